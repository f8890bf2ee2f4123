"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
A word can reveal such a value too if the corpus hardly ever uses it without
that value near by. How strongly is the pointwise mutual information of word
and value as a share of the value's own information: 1 means the word tells
all. Meetings in few different surroundings count for less, by how rarely the
corpus repeats such a meeting. Words above a threshold are generalised, those
that tell nearly all are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.words import slices
from quadro.sources.scratch import save

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
CONTEXT_WORDS = 8          # on either side of a value
GENERALISE_FROM = 0.85     # disclosure from which a word is generalised
REMOVE_FROM = 0.97         # disclosure from which it is removed

#: A match starts where a run of its first characters does, or where the last match ended (\G), so that long runs
#: are read once. The spans are those of the patterns without these conditions.
_EMAIL = regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"(?:(?<![0-9])|\G)[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: The same words as in Python's `regex` and in Spark.
_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_WORD_BEFORE = regex.compile(r"(?r)[\p{L}\p{M}\p{N}]+")   # searches backwards

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def find(text: str) -> list[Span]:
    """(start, end, kind) of the values in a text, by start, then kind."""
    out: list[Span] = []
    if "@" in text:
        out += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    if _DIGIT.search(text):
        out += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append((*m.span(), "card"))
        if "+" in text:
            out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per value: the document, the value, and the words around it."""
    for batch in batches:
        docs, values, words = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for start, end, _ in find(text or ""):
                left = [m[0].lower() for m in islice(_WORD_BEFORE.finditer(text, 0, start), CONTEXT_WORDS)][::-1]
                right = [m[0].lower() for m in islice(_WORD.finditer(text, end), CONTEXT_WORDS)]
                docs.append(doc_id)
                values.append(text[start:end].lower())
                words.append(left + right)
        yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(values, pa.string()), pa.array(words, pa.list_(pa.string()))],
                              ["doc_id", "value", "words"])


def revealing_terms(documents: DataFrame) -> DataFrame:
    """(doc_id, term, disclosure) for every document of `documents` (doc_id,
    text) that has a revealing word.

    The meetings of a word and a value are discounted as in absolute
    discounting: of n different surroundings, n - d count, where d follows
    from how many pairs meet in one and in two surroundings."""
    contexts = save(documents.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_contexts, "doc_id long, value string, words array<string>"), "contexts")
    met = (contexts.select("doc_id", "value", F.xxhash64("words").alias("context"), F.explode(F.array_distinct("words")).alias("term"))
           .groupBy("value", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id").alias("together")))
    met = save(met, "met")
    once, twice = met.agg(F.count_if(F.col("contexts") == 1), F.count_if(F.col("contexts") == 2)).first()
    discount = once / max(once + 2 * twice, 1)
    total = documents.count()
    words = documents.select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), _SEPARATOR))).alias("term"))
    frequency = words.groupBy("term").agg(F.count("*").alias("uses"))
    owners = contexts.groupBy("value").agg(F.count_distinct("doc_id").alias("holders"))
    information = F.log(F.lit(float(total)) / F.col("holders"))
    together = F.col("together") * (1 - discount / F.col("contexts"))
    mutual = F.log(F.lit(float(total)) * together / (F.col("holders") * F.col("uses")))
    strong = save(met.join(frequency, "term").join(owners, "value").filter(F.col("holders") < total)
                  .groupBy("term").agg(F.max(mutual / information).alias("disclosure"))
                  .filter(F.col("disclosure") >= GENERALISE_FROM), "strong")
    return words.join(strong, "term").select("doc_id", "term", "disclosure")


def disclosures(documents: DataFrame) -> DataFrame:
    """(doc_id, text, spans) for every row of `documents` (doc_id, text):
    spans holds start, end, kind and disclosure of everything that identifies
    someone, by start; patterns have disclosure 1. Positions count code
    points, ends are exclusive. NULL counts as empty. Words inside a pattern's
    span are not listed again. Other columns are ignored."""
    terms = save(revealing_terms(documents).groupBy(F.col("doc_id").alias("owner"))
                 .agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("terms")), "terms")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                rows = []
                for text, own in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    found = [(*s, 1.0) for s in find(text or "")]
                    if own:
                        own, taken = dict(own), [s[:2] for s in found]
                        found += [(*m.span(), TERM, own[m[0].lower()]) for m in _WORD.finditer(text) if m[0].lower() in own
                                  and not any(a < m.end() and m.start() < b for a, b in taken)]
                        found.sort(key=lambda s: s[0])
                    rows.append([dict(zip(("start", "end", "kind", "disclosure"), s)) for s in found])
                yield pa.record_batch([part.column(0), part.column(1), pa.array(rows, _SPANS)], ["doc_id", "text", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").join(terms, F.col("doc_id") == F.col("owner"), "left")
            .select("doc_id", "text", "terms")
            .mapInArrow(run, f"doc_id {kind}, text string, spans array<struct<start:int,end:int,kind:string,disclosure:double>>"))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("disclosure", pa.float64())]))


def sanitised(found: DataFrame) -> DataFrame:
    """(doc_id, text) with every span of `disclosures` replaced by its kind in
    brackets; words that tell nearly all are removed. Where spans overlap,
    the earlier one stands."""
    cut = F.aggregate(
        "spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(F.struct(
            F.concat(acc["done"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]),
                     F.when((s["kind"] == TERM) & (s["disclosure"] >= REMOVE_FROM), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))
            .alias("done"), s["end"].alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    return found.select("doc_id", cut.alias("text"))


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: how many values of each kind it holds, a SHA-256 of their
    places, and the places of everything found."""
    found = disclosures(documents).select("doc_id", "spans")
    patterns = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *[F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed(patterns), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
