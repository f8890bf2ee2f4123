"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `.sql` file beside an operator, streaming or plan module is named after
the job it states and reads the landed tables as views of the same
names. Tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ("quadro.operators", "quadro.streaming", "quadro.plans")


def reference_sql() -> dict[str, str]:
    """{job name: SQL} for every reference SQL file shipped with the package."""
    out = {}
    for package in PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p.read_text(encoding="utf-8")
    return out
