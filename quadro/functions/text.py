"""Column expressions that clean and normalise registry text.

Every function takes and returns a `Column`, is built from native Spark SQL
functions only (no Python UDF), and can therefore stay inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions import vocab

_WS = r"(?U)\s+"
_EXPANDING = "".join(ch for ch, _ in vocab.FOLD_EXPANSIONS)
# ASCII white space and punctuation but for the space and the underscore.
_SEPARATORS = "".join(ch for ch in map(chr, (*range(9, 14), *range(33, 127))) if not ch.isalnum() and ch != "_")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_id(prefix: str = "") -> Column:
    """The 14-character site id: root || order || check digits, never validated."""
    return F.concat(F.col(prefix + "cnpj_basico"), F.col(prefix + "cnpj_ordem"),
                    F.col(prefix + "cnpj_dv"))


def trim_ws(c) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_capital(c) -> Column:
    """Comma-decimal text to decimal(18,2); anything that is not a plain
    decimal number, or does not fit, gives NULL."""
    text = trim_ws(F.replace(_col(c), F.lit(","), F.lit(".")))
    plain = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, text.try_cast("decimal(18,2)"))


def clean_cnpj(c, pad: bool = True) -> Column:
    """Keep ASCII digits; left-pad to 14 when `pad`; more than 14 digits gives NULL."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    if not pad:
        return digits
    return F.when(F.length(digits) <= 14, F.lpad(digits, 14, "0"))


def mask_document(c) -> Column:
    """11 characters keep 4-9, 14 characters keep 7-9, wrapped in ***…**."""
    x = _col(c)
    n = F.length(x)
    return (F.when(n == 11, F.concat(F.lit("***"), F.substring(x, 4, 6), F.lit("**")))
            .when(n == 14, F.concat(F.lit("***"), F.substring(x, 7, 3), F.lit("**")))
            .otherwise(x))


def squeeze_spaces(c) -> Column:
    """Collapse Unicode white-space runs to one space and trim; NULL gives ''."""
    collapsed = F.regexp_replace(_col(c), _WS, " ")
    return F.coalesce(F.regexp_replace(collapsed, r"^ | $", ""), F.lit(""))


def fold_ascii(c) -> Column:
    """NFKD, keep printable ASCII and its white space, then every non-word
    character becomes one space. NULL gives ''."""
    x = F.coalesce(_col(c), F.lit(""))
    # Characters that fold to several ASCII characters are expanded one
    # character at a time, only on the rare rows that hold one.
    expansions = F.map_from_arrays(F.lit([ch for ch, _ in vocab.FOLD_EXPANSIONS]),
                                   F.lit([f for _, f in vocab.FOLD_EXPANSIONS]))
    expanded = F.array_join(F.transform(F.split(x, ""),
                                        lambda ch: F.coalesce(F.try_element_at(expansions, ch), ch)), "")
    has_expanding = F.length(F.translate(x, _EXPANDING, "")) != F.length(x)
    folded = F.translate(F.when(has_expanding, expanded).otherwise(x), vocab.FOLD_SOURCE, vocab.FOLD_TARGET)
    # Only characters beyond ASCII fold, and most texts have none.
    x = F.when(F.octet_length(x) == F.char_length(x), x).otherwise(folded)
    x = F.regexp_replace(x, r"[^\x20-\x7E\x09-\x0D]", "")
    # Replacing many matches of a regular expression takes about ten times as long.
    return F.translate(x, _SEPARATORS, " " * len(_SEPARATORS))


def _abbreviation_map() -> Column:
    keys = list(vocab.STREET_ABBREVIATIONS)
    return F.map_from_arrays(F.lit(keys), F.lit([vocab.STREET_ABBREVIATIONS[k] for k in keys]))


def address_tokens(c) -> Column:
    """Steps 1-7 of address normalisation: the expanded token array.

    Dots inside numbers go, text is upper-cased, letters and digits are
    split apart, the text is folded to ASCII, the literal S/N marker is
    removed, a leading LOC is blanked in place and abbreviations expand
    (one-letter ones only at positions 0 and 1)."""
    return _tokens(_spaced_text(c))


def _spaced_text(c) -> Column:
    x = F.coalesce(_col(c), F.lit(""))
    x = F.upper(F.regexp_replace(x, r"([0-9]+)[.]([0-9]+)", "$1$2"))
    x = F.regexp_replace(x, r"(?U)([A-Z])(\d)", "$1 $2")
    return F.regexp_replace(x, r"(?U)(\d)([A-Z])", "$1 $2")


def _tokens(spaced) -> Column:
    x = F.replace(F.concat(F.lit(" "), fold_ascii(spaced), F.lit(" ")), F.lit(" S N "), F.lit(" "))
    tokens = F.filter(F.split(x, " "), lambda t: t != "")
    abbrev = _abbreviation_map()
    known = list(vocab.STREET_ABBREVIATIONS)
    # The hashed membership test skips the map lookup for ordinary words.
    return F.transform(
        tokens,
        lambda t, i: F.when((i == 0) & (t == "LOC"), F.lit(""))
        .when(t.isin(*known) & ((F.length(t) > 1) | (i <= 1)), F.try_element_at(abbrev, t))
        .otherwise(t),
    )


def _is_number(s: Column) -> Column:
    # The first character rules most words out without a regular expression.
    return (s >= "0") & (s < ":") & s.rlike(r"^[0-9]+$")


def address_numbers(tokens) -> Column:
    """All-digit tokens without leading zeros, in order, empty ones dropped."""
    t = _col(tokens)
    return F.filter(F.transform(F.filter(t, _is_number), lambda s: F.regexp_replace(s, r"^0+", "")),
                    lambda s: s != "")


def address_words(tokens) -> Column:
    """Other non-blank tokens, de-duplicated and sorted by code point."""
    return F.sort_array(F.array_distinct(F.filter(_col(tokens), lambda s: (s != "") & ~_is_number(s))))


def address_join(words, numbers, need_words: bool = True, need_numbers: bool = True) -> Column:
    """Words then numbers joined by spaces; '' when a required part is empty."""
    w, n = _col(words), _col(numbers)
    empty = F.lit(False)
    if need_numbers:
        empty = empty | (F.size(n) == 0)
    if need_words:
        empty = empty | (F.size(w) == 0)
    return F.when(empty, F.lit("")).otherwise(F.array_join(F.concat(w, n), " "))


def address_from_tokens(tokens, need_words: bool = True, need_numbers: bool = True) -> Column:
    """Steps 8-10: distinct words sorted by code point, then the numbers
    without leading zeros in their order; '' when words or numbers are
    required and missing."""
    return address_join(address_words(tokens), address_numbers(tokens), need_words, need_numbers)


def normalize_address(c, need_words: bool = True, need_numbers: bool = True) -> Column:
    """Canonical address text that ignores word order, case, accents and
    street-type abbreviations, as one expression. On whole tables prefer
    `with_address`, which evaluates the token array once per row."""
    return address_from_tokens(address_tokens(c), need_words, need_numbers)


def with_address(df: DataFrame, source: Column, out: str, need_words: bool = True,
                 need_numbers: bool = True) -> DataFrame:
    """`df` plus column `out`, the canonical address of `source`. The spaced
    text, the token array and its two parts are separate projections, so the
    planner keeps them as columns instead of inlining (and re-evaluating) them."""
    return (df.withColumn("_addr_text", _spaced_text(source))
            .withColumn("_addr_tokens", _tokens("_addr_text"))
            .withColumn("_addr_words", address_words("_addr_tokens"))
            .withColumn("_addr_numbers", address_numbers("_addr_tokens"))
            .withColumn(out, address_join("_addr_words", "_addr_numbers", need_words, need_numbers))
            .drop("_addr_text", "_addr_tokens", "_addr_words", "_addr_numbers"))


def street_text(prefix: str = "") -> Column:
    """logradouro || ' ' || numero || ' ' || complemento, NULL parts as ''."""
    return F.concat_ws(" ", *[F.coalesce(F.col(prefix + n), F.lit(""))
                             for n in ("logradouro", "numero", "complemento")])


def _collapsed(raw: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(raw, _WS, " "), r"^ | $", "")


def normalize_phone_text(c) -> Column:
    """Canonical 'area number' from the text 'ddd number', or '' for junk."""
    raw = F.coalesce(_col(c), F.lit(""))
    return _phone_from(raw, _collapsed(raw))


def with_phones(df: DataFrame, pairs: list[tuple[str, str]], outs: list[str]) -> DataFrame:
    """`df` plus one canonical phone column per (ddd, number) pair (an
    output may replace an input column: all inputs are read first). The
    collapsed texts are their own projection, so the rule reads them as
    columns instead of re-evaluating the regular expressions per branch."""
    tmp = []
    for i, (ddd, number) in enumerate(pairs):
        raw = F.concat(F.coalesce(F.col(ddd), F.lit("")), F.lit(" "), F.coalesce(F.col(number), F.lit("")))
        df = df.withColumn(f"_phone_raw{i}", raw).withColumn(f"_phone_q{i}", _collapsed(F.col(f"_phone_raw{i}")))
        tmp += [f"_phone_raw{i}", f"_phone_q{i}"]
    for i, out in enumerate(outs):
        df = df.withColumn(out, _phone_from(F.col(f"_phone_raw{i}"), F.col(f"_phone_q{i}")))
    return df.drop(*tmp)


def _phone_from(raw: Column, q: Column) -> Column:
    pos = F.instr(q, " ")
    area = F.right(F.substring(q, 1, pos - 1), F.lit(2))
    number = F.replace(F.substring(q, pos + 1, 1 << 30), F.lit(" "), F.lit(""))
    return (F.when((raw == "") | (raw == "0 0"), F.lit(""))
            .when(F.right(q, F.lit(7)).rlike(r"^([0-9])\1{6}$"), F.lit(""))
            .when(pos > 0, F.when(F.length(number) < 4, F.lit(""))
                  .otherwise(F.concat(area, F.lit(" "), number)))
            .when(F.length(q) >= 9, q)
            .otherwise(F.lit("")))


def normalize_phone(ddd, number) -> Column:
    return normalize_phone_text(F.concat(F.coalesce(_col(ddd), F.lit("")), F.lit(" "),
                                         F.coalesce(_col(number), F.lit(""))))


def _unquoted(c) -> Column:
    x = trim_ws(F.coalesce(_col(c), F.lit("")))
    return F.regexp_replace(F.regexp_replace(x, r"^'", ""), r"'$", "")


def _email_from(x: Column) -> Column:
    return F.when(x.contains("@"), F.lower(x)).otherwise(F.lit(""))


def normalize_email(c) -> Column:
    """Trim, drop one leading and one trailing quote, lower-case; '' without '@'."""
    return _email_from(_unquoted(c))


def with_email(df: DataFrame, source: Column, out: str) -> DataFrame:
    """`df` plus column `out`, the canonical e-mail of `source`; the trimmed
    text is its own projection, so it is evaluated once per row."""
    return (df.withColumn("_email_text", _unquoted(source))
            .withColumn(out, _email_from(F.col("_email_text"))).drop("_email_text"))


def clean_activity(c) -> Column:
    """A typed activity code: with a '-', its first space-delimited token
    without hyphens; otherwise the trimmed text."""
    x = _col(c)
    first = F.replace(F.substring_index(x, " ", 1), F.lit("-"), F.lit(""))
    return F.when(x.contains("-"), trim_ws(first)).otherwise(trim_ws(x))


def phone_probe(c) -> Column:
    """A typed phone: its ASCII digits, first two as area code, normalised."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return normalize_phone_text(F.concat(F.substring(d, 1, 2), F.lit(" "), F.substring(d, 3, 1 << 30)))


def label_enum(c, labels: dict[str, str]) -> Column:
    """'<code> - <text>' for a known code, the code itself otherwise."""
    keys = list(labels)
    m = F.map_from_arrays(F.lit(keys), F.lit([f"{k} - {labels[k]}" for k in keys]))
    x = _col(c)
    return F.when(x.isNull(), x).otherwise(F.coalesce(F.try_element_at(m, x), x))


def tax_flag(c) -> Column:
    """'SIM' for 'S', 'NÃO' for anything else, NULL included."""
    return F.when(F.coalesce(_col(c), F.lit("")) == "S", F.lit("SIM")).otherwise(F.lit("NÃO"))


def format_date(c) -> Column:
    """yyyyMMdd to dd/MM/yyyy without calendar check; sentinels give ''."""
    x = _col(c)
    return (F.when(x.rlike(r"^\s*(0|00000000|nan)?\s*\z"), F.lit(""))
            .when(x.rlike(r"^[0-9]{8}\z"),
                  F.concat(F.substring(x, 7, 2), F.lit("/"), F.substring(x, 5, 2), F.lit("/"),
                           F.substring(x, 1, 4)))
            .otherwise(x))


def node_type(c) -> Column:
    x = _col(c)
    keys = list(vocab.NODE_TYPES)
    m = F.map_from_arrays(F.lit(keys), F.lit([vocab.NODE_TYPES[k] for k in keys]))
    return F.coalesce(F.try_element_at(m, F.substring(x, 1, 3)), F.lit("Desconhecido"))


def node_label(c) -> Column:
    x = _col(c)
    known = F.substring(x, 1, 3).isin(*vocab.NODE_TYPES)
    return F.when(known, F.substring(x, 4, 1 << 30)).otherwise(x)


def clean_postal_code(c) -> Column:
    """ASCII digits of the code, valid only when exactly eight remain."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(d) == 8, d)


def strip_prefix(c, n: int = 3) -> Column:
    return F.substring(_col(c), n + 1, 1 << 30)
