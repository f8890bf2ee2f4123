"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("empresas", "estabelecimentos", "socios", "simples", "codigos", "usuarios", "acessos",
          "cep_linhas", "cep_respostas", "cep_cache")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def diff(expected: list, actual: list, limit: int = 5) -> str:
    from collections import Counter
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"{len(expected)} expected vs {len(actual)} actual; missing {missing}; extra {extra}"
