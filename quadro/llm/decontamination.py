"""Benchmark questions inside training documents, re-parameterised ones too.

Texts become templates: numbers, names and units give way to typed
placeholders, so "Anna buys 3 kg" and "Peter buys 12 kg" read the same.
Windows of template tokens are joined by hash with the benchmark's, and the
values behind the placeholders must correspond: where the benchmark repeats a
value, the document must repeat its own.

A word put in or left out splits a passage into pieces at different offsets.
Pieces whose values agree are joined before their windows are counted. Texts
shorter than a window are one window of their own length.

Windows of little but placeholders would match any table of numbers or list of
names. They don't count, unless a text has no others; then all values must be
the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.sources.scratch import save

WINDOW = 8
MIN_WORDS = 4              # words besides placeholders that let a text shorter than a window match with other values
TELLING_WORDS = 2          # the same for a window of a longer text
MIN_SHARE = 0.5            # of a benchmark text's windows that a document must hold
BROADCAST_WINDOWS = 2_000_000

UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs day days week weeks month months "
         "year years % usd eur gbp dollars dollar euros euro cents cent meters metres kilometers kilometres "
         "kilograms grams liters litres miles feet inches pounds hours minutes seconds degrees").split()

_NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
_UNIT = "(?:" + "|".join(UNITS) + ")"
#: Pattern and placeholder, applied in this order. None adds or removes white space, so tokens keep their places.
_SLOTS = (
    (rf"(?i)(?<![\p{{L}}0-9]){_NUMBER}(\s?){_UNIT}(?![\p{{L}}0-9])", "\u0001$1\u0002"),
    (_NUMBER, "\u0001"),
    (r"(?<=[\p{Ll}0-9\u0001\u0002,;:]\x20)\p{Lu}\p{L}*|(?<![\p{L}\p{M}0-9])\p{Lu}(?:\p{Ll}\p{L}*)?(?!\p{L})", "\u0003"),
)
_PUNCTUATION = r"[^\p{L}\p{M}0-9\s\u0001-\u0003]+"


def with_templates(texts: DataFrame) -> DataFrame:
    """Adds `raw` and `template`, the tokens before and after placeholders
    are put in; token i of one belongs to token i of the other."""
    plain = F.coalesce(F.regexp_replace("text", r"\s+", " "), F.lit(""))
    marked = plain
    for pattern, placeholder in _SLOTS:
        marked = F.regexp_replace(marked, pattern, placeholder)
    clean = [F.split(F.trim(F.lower(F.regexp_replace(x, _PUNCTUATION, ""))), " ") for x in (plain, marked)]
    return texts.withColumn("raw", clean[0]).withColumn("template", clean[1])


def _windows(width: Column | int) -> Column:
    """Position and hash of every window of `width` template tokens."""
    last = F.size("template") - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice("codes", i + 1, width)).alias("hash"))))


def _with_codes(texts: DataFrame) -> DataFrame:
    return with_templates(texts).withColumn("codes", F.transform("template", lambda t: F.xxhash64(t)))


def _slots(width: Column) -> Column:
    """The values behind the placeholders of a window: the benchmark's, the
    document's, and the latter with the names next to it, as in "Mary Ann"."""
    def slot(j: Column) -> Column:
        at = F.col("at") + j
        named = lambda i: F.get("template", i).startswith("\u0003")
        beside = [F.when(named(at) & named(i), F.get("raw", i)) for i in (at - 1, at + 1)]
        return F.struct(F.get("item_values", j).alias("theirs"), F.get("raw", at).alias("ours"),
                        F.array_compact(F.array(F.get("raw", at), *beside)).alias("name"))

    return F.transform(F.filter(F.sequence(F.lit(0), width - 1), lambda j: F.get("slot", j)), slot)


def _consistent(slots: Column) -> Column:
    """Whether each value of the benchmark has one counterpart."""
    return F.forall(slots, lambda p: F.size(F.aggregate(
        F.filter(slots, lambda q: q["theirs"] == p["theirs"]), p["name"], lambda name, q: F.array_intersect(name, q["name"]))) > 0)


def _joined(seed: Column) -> Column:
    """A piece with all others that agree with it, nearest first."""
    others = F.array_sort(F.transform("pieces", lambda q: F.struct(
        F.abs(q["offset"] - seed["offset"]).alias("distance"), q["found"].alias("found"), q["slots"].alias("slots"))))
    return F.aggregate(others, F.struct(seed["found"].alias("found"), seed["slots"].alias("slots")), lambda acc, q: F.when(
        _consistent(F.array_union(acc["slots"], q["slots"])),
        F.struct(F.array_union(acc["found"], q["found"]).alias("found"), F.array_union(acc["slots"], q["slots"]).alias("slots")))
        .otherwise(acc))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, exact): the documents that hold a benchmark
    text, with the share of its windows found and whether every value is the
    benchmark's own.

    `documents` has doc_id and text, `benchmark` item_id and text. Texts
    without words match nothing. Repeated rows count once. Other columns are
    ignored."""
    width = F.least(F.size("template"), F.lit(WINDOW))
    items = (_with_codes(benchmark.select("item_id", "text").distinct()).filter(F.array_join("raw", "") != "")
             .withColumn("width", width))
    # A capitalised word that the same text also writes in lower case is no name.
    plain = F.filter(F.slice("template", F.col("w.at") + 1, F.col("width")), lambda t: ~t.rlike("[\u0001-\u0003]"))
    each = (items.select("item_id", "text", "width", "raw", "template", F.explode(_windows(F.col("width"))).alias("w"))
            .withColumn("telling", (F.size(plain) >= F.when(F.col("width") < WINDOW, MIN_WORDS).otherwise(TELLING_WORDS)).cast("int")))
    one_text = Window.partitionBy("item_id", "text")
    index = save(each.withColumn("best", F.max("telling").over(one_text)).filter(F.col("telling") == F.col("best"))
                 .withColumn("windows", F.count("*").over(one_text))
                 .select("item_id", "width", "windows", "telling", "w.hash", F.col("w.at").alias("item_at"),
                         F.slice("raw", F.col("w.at") + 1, F.col("width")).alias("item_values"),
                         F.transform(F.slice("template", F.col("w.at") + 1, F.col("width")), lambda t: t.rlike("[\u0001-\u0003]")).alias("slot"),
                         F.array_intersect("raw", "template").alias("ordinary")), "benchmark_windows")
    small = index.count() <= BROADCAST_WINDOWS
    widths = sorted({WINDOW, *(r.width for r in index.select("width").distinct().collect())})
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    windows = F.concat(*[F.coalesce(_windows(F.lit(w)), F.array()) for w in widths])
    found = _with_codes(keyed).select("doc_id", "key", F.explode(windows).alias("w")).select("doc_id", "key", "w.*")
    hits = save(found.join(F.broadcast(index) if small else index, "hash"), "hits")
    keys = save(hits.select("key").distinct(), "keys")
    texts = with_templates(keyed.join(keys, "key", "left_semi").select("key", "text").dropDuplicates(["key"]))

    same = lambda slots: F.forall(slots, lambda p: p["theirs"] == p["ours"])
    pieces = (hits.join(texts, "key").withColumn("slots", _slots(F.col("width")))
              .filter(F.forall("slots", lambda p: (p["theirs"] == p["ours"]) | ~F.array_contains("ordinary", p["theirs"])))
              .filter((F.col("telling") == 1) | same(F.col("slots")))
              .groupBy("doc_id", "key", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
              .agg(F.collect_set("item_at").alias("found"), F.first("windows").alias("windows"),
                   F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
              .filter(_consistent(F.col("slots"))))
    share = lambda found: F.size(found) / F.col("windows")
    passages = (pieces.groupBy("doc_id", "key", "item_id")
                .agg(F.collect_list(F.struct("offset", "found", "slots")).alias("pieces"), F.first("windows").alias("windows"))
                .filter(share(F.array_distinct(F.flatten("pieces.found"))) >= MIN_SHARE)
                .select("doc_id", "item_id", "windows", F.explode(F.transform("pieces", _joined)).alias("p")))
    return (passages.filter(share(F.col("p.found")) >= MIN_SHARE)
            .groupBy("doc_id", "item_id").agg(F.max(share(F.col("p.found"))).alias("share"), F.max(same(F.col("p.slots"))).alias("exact")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that hold a benchmark text."""
    leaks = save(contaminated(documents, benchmark).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
