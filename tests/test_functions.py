"""Edge-case vectors of the cleaning rules, plus plan checks."""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quadro.functions import text as T
from quadro.functions import vocab


def values(spark, col_fn, inputs, schema="a string"):
    df = spark.createDataFrame([(x,) for x in inputs], schema)
    return [r[0] for r in df.select(col_fn(F.col("a"))).collect()]


ADDRESSES = [
    ("Av. Paulista 1.000 sala01", "AVENIDA PAULISTA SALA 1000 1"),
    ("PAULISTA AVENIDA 1000 SALA 1", "AVENIDA PAULISTA SALA 1000 1"),
    ("São João 010 BL A", "A BLOCO JOAO SAO 10"),
    ("R A 5", "AREA RUA 5"),
    ("LOC Q 7", "QUADRA 7"),
    ("AE 4 BL B", "AREA ESPECIAL B BLOCO 4"),
    ("DAS FLORES S/N KM 5", "DAS FLORES KM 5"),
    ("DAS FLORES SN KM 5", "DAS FLORES KM SN 5"),
    ("DAS FLORES S / N KM 5", "DAS FLORES KM N S 5"),
    ("BRASIL 20 10", "BRASIL 20 10"),
    ("BRASIL 10 1º ANDAR", "1o ANDAR BRASIL 10"),
    ("KM 1.234.567", "KM 1234 567"),
    ("DAS FLORES S/N", ""),
    ("BRASIL 000", ""),
    ("123 456", ""),
    ("", ""),
    (None, ""),
]


def test_addresses(spark):
    got = values(spark, T.normalize_address, [a for a, _ in ADDRESSES])
    assert got == [e for _, e in ADDRESSES]
    df = spark.createDataFrame([(a,) for a, _ in ADDRESSES], "a string")
    staged = [r.x for r in T.with_address(df, F.col("a"), "x").collect()]
    assert staged == [e for _, e in ADDRESSES]


def test_folding_of_every_ascii_character(spark):
    ascii_text = [f"a{chr(i)}é" for i in range(128)]
    kept = {i: chr(i) if chr(i).isalnum() or chr(i) == "_" else " " for i in (*range(9, 14), *range(32, 127))}
    assert values(spark, T.fold_ascii, ascii_text) == [f"a{kept.get(i, '')}e" for i in range(128)]
    assert values(spark, T.fold_ascii, [t[:2] for t in ascii_text]) == [f"a{kept.get(i, '')}" for i in range(128)]


def test_phones(spark):
    pairs = [("0011", "3333 4444", "11 33334444"), ("11", "3333-4444", "11 3333-4444"),
             ("", "933334444", "933334444"), ("11", "99999999", ""), ("0", "0", ""),
             ("11", "123", ""), ("", "33334444", ""), ("", "", "")]
    df = spark.createDataFrame([(d, n) for d, n, _ in pairs], "d string, n string")
    assert [r[0] for r in df.select(T.normalize_phone("d", "n")).collect()] == [e for _, _, e in pairs]


def test_phone_probe(spark):
    assert values(spark, T.phone_probe, ["(11) 4002-8922", "", "11"]) == ["11 40028922", "", ""]


def test_emails(spark):
    # Made-up addresses.
    got = values(spark, T.normalize_email, ["'A@Example.com'", "none", "  x@Y.example ", "'", None])
    assert got == ["a@example.com", "", "x@y.example", "", ""]


def test_activity_probes(spark):
    got = values(spark, T.clean_activity, ["1099699 - Outros", "6201-5/01", " 1234567 ", "-"])
    assert got == ["1099699", "62015/01", "1234567", ""]


def test_dates(spark):
    got = values(spark, T.format_date, ["20240131", "20241399", "00000000", "0", "nan", "", "2024-01-31", None, "  0 ", " 20240131"])
    assert got == ["31/01/2024", "99/13/2024", "", "", "", "", "2024-01-31", None, "", " 20240131"]


def test_clean_cnpj(spark):
    got = values(spark, T.clean_cnpj, ["12.345.678/0001-95", "191", "abc", "1" * 15, None])
    assert got == ["12345678000195", "00000000000191", "0" * 14, None, None]
    again = values(spark, T.clean_cnpj, [x for x in got if x is not None])
    assert again == [x for x in got if x is not None]


def test_masking_is_idempotent(spark):
    got = values(spark, T.mask_document, ["12345678901", "***456789**", "12345678000195", "123", ""])
    assert got == ["***456789**", "***456789**", "***780**", "123", ""]
    assert values(spark, T.mask_document, got[:2]) == got[:2]


def test_capital(spark):
    got = values(spark, T.parse_capital, ["1000,50", "", "0,00", "1.234,56", "NAO INFORMADO", " 12,3 ", "-",
                                          "1e5", "99999999999999999999,00"])
    assert got == [Decimal("1000.50"), None, Decimal("0.00"), None, None, Decimal("12.30"), None, None, None]


def test_fold(spark):
    got = values(spark, T.fold_ascii, ["SÃO JOÃO", "S.A.", "1º", "½ ﬁ Ǆ", None, "a\tb"])
    assert got == ["SAO JOAO", "S A ", "1o", "12 fi DZ", "", "a b"]


def test_fold_agrees_with_unicode_for_every_character(spark):
    chars = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    folded = [unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode() for c in chars]
    # Joined by lines of 1000 characters; control characters other than white space vanish.
    lines = ["x".join(chars[i:i + 1000]) for i in range(0, len(chars), 1000)]
    expected = ["x".join(folded[i:i + 1000]) for i in range(0, len(chars), 1000)]
    expected = [re.sub(r"\W", " ", re.sub(r"[\x00-\x08\x0e-\x1f\x7f]", "", e), flags=re.ASCII) for e in expected]
    assert values(spark, T.fold_ascii, lines) == expected


def test_squeeze(spark):
    got = values(spark, T.squeeze_spaces, ["  SALA\t 1   B  ", None, "x"])
    assert got == ["SALA 1 B", "", "x"]


def test_postal_codes(spark):
    got = values(spark, T.clean_postal_code, ["01310-100", " 01310100 ", "1310100", None, "0131010000"])
    assert got == ["01310100", "01310100", None, None, None]


def test_enums(spark):
    got = values(spark, lambda c: T.label_enum(c, vocab.REGISTRY_STATUS), ["02", "99", "", None])
    assert got == ["02 - ATIVA", "99", "", None]
    assert values(spark, T.tax_flag, ["S", "N", "", None]) == ["SIM", "NÃO", "NÃO", "NÃO"]


def test_nodes(spark):
    ids = ["PJ_123", "PF_***1**-A", "PE_X", "EN_A-B-C", "TE_11 1", "EM_a@b", "XX_1", "pj_1"]
    assert values(spark, T.node_type, ids) == ["Pessoa Jurídica", "Pessoa Física", "Pessoa Estrangeira",
                                                "endereco", "telefone", "email", "Desconhecido", "Desconhecido"]
    assert values(spark, T.node_label, ids) == ["123", "***1**-A", "X", "A-B-C", "11 1", "a@b", "XX_1", "pj_1"]


@pytest.mark.parametrize("fn", [T.normalize_address, T.fold_ascii, T.normalize_email, T.squeeze_spaces,
                                T.format_date, T.clean_cnpj, T.mask_document])
def test_no_python_udf_in_cleaning(spark, fn):
    df = spark.createDataFrame([("x",)], "a string").select(fn(F.col("a")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cap_per_key_and_top_list_repeats(spark):
    from quadro.operators import contacts, listing
    # Made-up link rows: key X held by three sites, key Y by two.
    links = spark.createDataFrame(
        [("PJ_1", "EN_X", "end", 2), ("PJ_2", "EN_X", "end", 2), ("PJ_3", "EN_X", "end", 2),
         ("PJ_4", "EN_Y", "end", 2), ("PJ_5", "EN_Y", "end", 2)],
        "id1 string, id2 string, descricao string, valor bigint")
    assert [tuple(r) for r in contacts.top_shared(links, "end", "endereco").collect()] == [(1, "X", 2), (2, "Y", 2)]
    assert len(contacts.top_shared(links, "end", "endereco", distinct=False).collect()) == 5
    first = listing.cap_per_key(links, ["id2"], ["id1"], 1).select("id2", "id1").collect()
    assert sorted(tuple(r) for r in first) == [("EN_X", "PJ_1"), ("EN_Y", "PJ_4")]
