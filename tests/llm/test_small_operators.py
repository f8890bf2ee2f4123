"""Corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quadro.llm import decontamination, language_model, mixing, personal_data, quality, sharding, toxicity, url_filters

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------ sharding

def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i % 397, "x" * (i * 37 % 211), "s") for i in range(1500)] + [(None, None, "s"), (7, "é" * 500, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = sharding.contiguous_shards(df, 6, sharding.text_bytes()).toPandas()
    assert len(got) == len(rows)
    got["size"] = [len((t or "").encode()) + 1 for t in got.text]
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    ordered = got.sort_values(["shard", "slot"]).doc_id.fillna(-1).tolist()
    assert ordered == sorted(ordered)


def test_shards_of_equal_keys_and_of_nothing(spark):
    same = spark.createDataFrame([(1, "abc")] * 400, "doc_id long, text string").repartition(4)
    sizes = sharding.contiguous_shards(same, 8, sharding.text_bytes()).groupBy("shard").count().toPandas()
    assert sizes["count"].tolist() == [50] * 8
    assert sharding.document_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    crc = sharding.document_shards(same).first().text_crc32
    assert crc == zlib.crc32(b"abc")


# ------------------------------------------------------------ mixing

def fill(sizes, weights, times):
    """Targets by repeated sharing of the excess."""
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        total = sum(w for s, w in weights.items() if s not in full)
        over = {s for s in weights if s not in full and left * weights[s] / total > times * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in weights if s not in full}
        for s in over:
            target[s] = times * sizes[s]
            left -= target[s]
        full |= over


def test_mix_reaches_targets(spark):
    rows = [(i, "abcd"[min(i % 7, 3)] if i % 11 else None, " ".join(["w"] * (i * i % 97))) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mixed_documents(df).join(df.select("doc_id", "source"), "doc_id").toPandas()
    sizes = Counter()
    for _, s, t in rows:
        sizes[s] += len(WORDS.findall(t))
    names = sorted((s for s in sizes if s is not None)) + [None]
    expected = fill(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, 3)
    for s, part in got.groupby(got.source.fillna("-")):
        target = expected[None if s == "-" else s]
        assert part.target.iloc[0] == pytest.approx(target)
        assert abs(part.taken.sum() - target) <= 5
    assert (got.taken <= 3 * got["size"]).all()
    again = mixing.mixed_documents(df.repartition(3)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mixed_documents(df.limit(0)).count() == 0


def test_mixed_rows_reach_targets_and_keep_their_columns(spark):
    """Also with NULLs, a repeated row and columns named like the operator's own."""
    rows = [(i, "abcd"[min(i % 7, 3)] if i % 11 else None, " ".join(["w"] * (i * i % 97)) if i % 50 else None, -i, "x")
            for i in range(900)]
    df = spark.createDataFrame(rows + rows[5:6], "doc_id long, source string, text string, p long, at string")
    got = mixing.mixed(df.repartition(5))
    assert got.columns == df.columns
    got = [tuple(r) for r in got.collect()]
    assert set(got) <= set(rows) and max(Counter(got).values()) <= 6
    sizes, taken = Counter(), Counter()
    for count, table in ((sizes, rows + rows[5:6]), (taken, got)):
        for _, source, text, *_ in table:
            count[source] += len(WORDS.findall(text or ""))
    names = sorted(s for s in sizes if s is not None) + [None]
    for source, target in fill(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, 3).items():
        assert abs(taken[source] - target) <= 5
    assert mixing.mixed(df.limit(0)).count() == 0


def test_flight_keeps_totals():
    rng = np.random.default_rng(0)
    size, p, draw = rng.integers(1, 500, 800).astype(float), np.full(800, 0.37), rng.random(800)
    out = mixing.flight(size, p, draw)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(p.sum()) and out @ size == pytest.approx(p @ size)


def test_mix_passes_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 50)
    df = spark.range(700).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source", "1 + id % 40 size")
    got = mixing.mix_sources(df).toPandas()
    assert len(got) == 700
    for _, part in got.groupby("source"):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 3


# ------------------------------------------------------- decontamination

def test_reparameterised_questions_are_found(spark):
    question = ("On the first day the farmer Anna sold 12 apples at the market and later Anna gave 3 kg of pears "
                "to her neighbour so how many of the 12 apples were left")
    filler = "nothing here has anything to do with the task at all and it goes on for a while "
    other = question.replace("Anna", "Peter").replace("12", "40").replace("3 kg", "7 lb")
    broken = question.replace("the farmer Anna", "the farmer Peter").replace("of the 12", "of the 99")
    docs = spark.createDataFrame(
        [(1, filler + question + " " + filler, 0), (2, filler + other, 0), (3, broken, 0), (4, filler * 9, 0), (5, None, 0), (6, "", 0),
         (1, filler + question + " " + filler, 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, question), (11, None), (12, "too short"), (10, question)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.exact) for r in decontamination.contaminated(docs, items).collect()}
    assert got == {1: (10, True), 2: (10, False)}
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_names_inserted_words_and_short_questions(spark):
    tom = "Tom has 5 red apples. Tom buys 3 more apples. Tom then eats 2 apples. How many apples does Tom have left?"
    long = ("yesterday the old baker made twenty round loaves for his shop and sold all but seven of them before the "
            "clock struck noon again")
    eight = "which large river runs through the old capital"
    short = "who wrote the first novel"
    anna = ("every morning Anna walks along the river to her school where she learns to read and write and count until "
            "the bell rings and then the other children and Anna walk all the way back home past the mill")
    items = spark.createDataFrame(list(enumerate([tom, long, eight, short, anna])), "item_id long, text string")
    rows = [(0, tom.replace("Tom", "Mary")), (1, long.replace("his shop", "his small shop")), (4, anna.replace("Anna", "Mary Ann"))]
    rows += [(10 + i, "so " * i + eight + " then") for i in range(4)] + [(20, "tell me " + short + " ever"), (30, "who wrote the second novel")]
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {(0, 0), (1, 1), (4, 4), (10, 2), (11, 2), (12, 2), (13, 2), (20, 3)}


# ------------------------------------------------------------ URLs

def test_page_verdicts(spark):
    link = '<a href="https://farm.bad.net/x">x</a>'
    rows = [(1, "https://WWW.Example.com/en/a?b", ""), (2, "http://example.com/en/", ""), (3, "http://a.example.com/de", ""),
            (4, "https://farm.bad.net/fr/1", ""), (5, "http://links.there.org/x", link), (6, "http://unknown.org#f", None),
            (7, None, None), (8, "no scheme", ""), (9, "https://farm.bad.net/en/", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("a.example.com", "/de", "com/", "allow"), 4: ("farm.bad.net", "/fr/1", "net/fr/", "block"),
        5: ("links.there.org", "/x", None, "block"), 6: ("unknown.org", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("farm.bad.net", "/en/", None, "block")}


# ------------------------------------------------------------ toxicity

def test_lexicon_folds_and_spares_phrases():
    """The insults are stand-ins made up for the test."""
    lexicon = toxicity.Lexicon({"grumbel": 4.0}, ("grumbel soup",))
    hits = lambda t: lexicon.total(toxicity.fold(t))
    assert hits("You GRUMBEL!") == hits("you grumb3l") == hits("grumbеls") == 4.0   # the second e is Cyrillic
    assert hits("a grumbel soup, please") == hits("xgrumbel") == hits(None) == 0.0
    assert hits("grumbel soup for a grumbel") == 4.0


def test_toxicity_learns_from_labels(spark):
    """The marked words are made up for the test."""
    rows = [(i, f"plain words number {'abcdefghij'[i % 10]} and more " + ("zorkish" + "aeiou"[i % 5] if i % 4 == 0 else "calm")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.scored_documents(docs, labels).toPandas().set_index("doc_id")
    assert len(got) == 402 and got.score.between(0, 1).all()
    assert all(got.predicted[i] == (i % 4 == 0) for i in range(400)) and got.predicted[1000] == 0
    assert toxicity.scored_documents(docs, labels.limit(0)).count() == 402


def test_clean_words_that_begin_like_an_entry_are_spared(spark):
    """The marked words are made up for the test."""
    rows = [(i, "plain words and " + ("zork" + "aeiou"[i // 4 % 5] if i % 4 == 0 else "zorkestra" if i % 100 == 1 else "calm")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = toxicity.train(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int"))
    hits = lambda t: lexicon.total(toxicity.fold(t))
    assert lexicon.exceptions == ("zorkestra",)
    assert hits("the zorkestra plays") == 0.0 < hits("you zorka") == hits("zorkestra, zorka")


# ------------------------------------------------------------ personal data

def test_patterns():
    """Addresses, numbers and cards are made up for the test."""
    text = "mail a.b@x.example.org or +1 (234) 555-0100, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111111111111112"
    assert [(k, text[a:b]) for a, b, k in personal_data.find(text)] == [
        ("email", "a.b@x.example.org"), ("phone", "+1 (234) 555-0100"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert personal_data.find("") == []


def test_revealing_words_are_found_and_replaced(spark):
    """A made-up nickname that only ever stands near one made-up address."""
    rows = [(i, f"note {i} from zebulon at z@example.org about item {i * 7}") for i in range(6)]
    rows += [(100 + i, f"note {i} about item {i * 7} from nobody at all") for i in range(200)] + [(400, None), (401, "ask zebulon")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = personal_data.personal_data_report(docs).toPandas().set_index("doc_id")
    assert len(report) == len(rows) and report.n_email.sum() == 6
    assert report.spans[401] == "term:4:11" and report.spans[400] == "" and report.spans[100] == ""
    assert "z@" not in " ".join(r.text or "" for r in personal_data.sanitised(personal_data.disclosures(docs)).collect())


def test_names_beside_rare_or_many_values_are_found(spark):
    """Made-up names: one beside five made-up values, one beside a value that only two texts hold."""
    values = "a@example.org b@example.org +1 234 555 0100, +1 234 555 0101, 4111 1111 1111 1111"
    rows = [(i, f"plain{i} zebulon {values} item{i}") for i in range(4)]
    rows += [(10, "yes ask quillon q@example.org today"), (11, "or write quillon q@example.org instead")]
    rows += [(100 + i, f"yes or ask write today instead plain{i} item{i}") for i in range(300)]
    report = personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert [report.spans[i].count("term") for i in (0, 3, 10, 11, 100)] == [1, 1, 1, 1, 0]
    assert "term:7:14" in report.spans[0] and "term:8:15" in report.spans[10]


# ------------------------------------------------------------ quality

def test_measures_match_a_plain_count():
    import pyarrow as pa
    texts = ["a b c d e f g h i a b c d e f g h i", "x\nx\n \n\nx y\nx", None, "", "é #% <b>\t|", "w " * 40, "a b c d e f g h"]
    got = pd.DataFrame(quality.measures(pa.array(texts, pa.string())))
    for i, t in enumerate(t or "" for t in texts):
        words = WORDS.findall(t)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in t.split("\n") if WORDS.search(x)]
        assert got.iloc[i].tolist() == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)),
                                        len(lines) - len(set(lines)), len(covered)], repr(t)


def test_classifier_on_held_out_rows(spark):
    rows = [(i, " ".join(f"{'good' if i % 3 else 'junk'}{(i * j) % 50}" for j in range(1, 40))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = quality.assess(docs, model).toPandas().set_index("doc_id")
    passed = got[~got.base_failed]
    assert all(passed.kept == [i % 3 > 0 for i in passed.index]) and not got.kept[900]
    assert quality.good_documents(docs, model).count() == got.kept.sum()
    assert quality.assess(docs, quality.train(docs, labels.limit(0))).filter("kept").count() == len(passed)


# ------------------------------------------------------- language model

def test_scores_and_base(spark):
    rows = [(i, " ".join(["The", "cat", "sat.", f"w{i % 13}", "on", f"rare{i}"] * (1 + i % 3))) for i in range(80)] + [(200, None), (201, "")]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d, _ in rows}
    tokens = {d: WORDS.findall((t or "").lower()) + ["\n"] for d, t in rows}
    count = Counter(w for d, ws in tokens.items() if not held[d] for w in ws)
    n, v = sum(count.values()), len(count)
    for d, ws in tokens.items():
        r = got.loc[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[d], len(ws), sum(count[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (n + v + 1)) for w in ws))
        assert r.score < 0
    out = got[got.held_out]
    assert out.score.sum() > out.base_score.sum()


def _tables_one_by_one(customers, pull, discount, rng, sweeps):
    """Mean number of tables when single customers leave and sit down again."""
    tables, seen = [1] * customers, []
    for _ in range(sweeps):
        for _ in range(customers):
            at = rng.choices(range(len(tables)), tables)[0]
            tables[at] -= 1
            tables = [t for t in tables if t]
            at = rng.choices(range(len(tables) + 1), [t - discount for t in tables] + [pull])[0]
            tables = tables + [1] if at == len(tables) else [t + (i == at) for i, t in enumerate(tables)]
        seen.append(len(tables))
    return np.mean(seen[sweeps // 10:])


@pytest.mark.parametrize("customers, pull", [(2, 0.5), (6, 0.05), (9, 3.0), (40, 2.0), (150, 40.0)])
def test_tables_match_a_plain_gibbs_sampler(customers, pull):
    draws = (np.arange(2000) + 0.5) / 2000
    got = language_model.seat(np.full(2000, customers), np.full(2000, pull), draws, 0.6).mean()
    expected = _tables_one_by_one(customers, pull, 0.6, random.Random(4), 600_000 // customers)
    assert got == pytest.approx(expected, rel=0.05)


def test_word_pairs_share_all_probability(spark):
    """After any word, known words and one unseen word add up to 1; the order of words matters."""
    rng = random.Random(8)
    train = [d for d in range(400) if zlib.crc32(str(d).encode()) % 7 != 2][:60]
    asked = [d for d in range(400, 4000) if zlib.crc32(str(d).encode()) % 7 == 2]
    texts = [" ".join(rng.choice(["red fox", "old fox", "the red", "a", "dog"]) for _ in range(rng.randrange(30))) for _ in train]
    probes = ["red fox", "fox red"]
    rows = list(zip(train, texts)) + list(zip(asked, probes))
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).toPandas().set_index("doc_id")
    score = dict(zip(probes, got.score[asked[:len(probes)]]))
    assert len(got) == len(rows) and score["red fox"] > score["fox red"] + 0.2

    blocks = spark.createDataFrame([(1, 2, 5, 2), (1, 3, 1, 1), (2, 1, 3, 1), (3, 1, 1, 1), (0, 1, 2, 2), (2, 0, 2, 1)],
                                   "context long, word long, uses long, blocks long")
    counts = blocks.toPandas()
    table = [(w, int(counts.uses[counts.word == w].sum()), int(counts.blocks[counts.context == w].sum()),
              int(counts.blocks[counts.word == w].sum())) for w in (0, 1, 2, 3, 9)]
    seats, pairs = language_model.sample(spark.createDataFrame(table, "word long, uses long, after long, before long"), blocks, 4, 0.5)
    seats, pairs = {r.word: r for r in seats.collect()}, pairs.collect()
    for context in (0, 1, 2, 3):
        size = sum(p.uses for p in pairs if p.context == context)
        shared = sum(s.pull * seats[w].samples[i].chance for w in seats for i, s in enumerate(seats[context].samples)) / language_model.SAMPLES
        assert (sum(p.own for p in pairs if p.context == context) + shared) / (language_model.STRENGTH + size) == pytest.approx(1, abs=1e-5)


def test_pairs_travel_packed():
    """Hashes of pairs reach their part unchanged, in less room than one number each."""
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 200_000, dtype=np.uint64))
    uses = np.arange(len(keys)) % 3
    messages = pa.Table.from_batches([language_model._messages(7, 2, keys, uses=uses)])
    assert messages["part"].to_pylist() == [0, 1, 2, 3] and sum(messages["size"].to_pylist()) == len(keys)
    got = language_model._opened(messages, "keys", "uses")
    assert (got[0] == keys).all() and (got[1] == uses).all()
    assert messages.select(["keys", "uses"]).nbytes < 8 * len(keys)


def test_model_of_odd_tables(spark):
    schema = "doc_id long, text string, word long, block string"
    assert language_model.score_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, 1, "x"), (3, "A a\tb", 2, None), (3, "A a\tb", 2, None), (4, "b " * 50_000, None, "y")]
    got = language_model.score_documents(spark.createDataFrame(rows, schema)).toPandas()
    assert sorted(got.n_tokens) == [1, 4, 4, 50_001] and got.score.notna().all()


def test_tables_of_numbers_and_names_are_no_leaks(spark):
    """Made-up questions and documents."""
    items = ["What comes next in this row of numbers 2 4 8 16 32 64 128 256 512",
             "Anna buys 3 red apples and gives 2 of them to Peter before she goes home by bus",
             "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9"]
    rain = "Rain in millimetres was " + " ".join(str(i * 7 % 53) for i in range(40)) + " that year"
    names = " ".join(["Present were"] + [chr(65 + i % 26) + "ora" + chr(97 + i % 7) for i in range(60)])
    documents = [rain, names, "9 " * 100_000, " ".join(str(i) for i in range(1000)),
                 "So: " + items[1].replace("Anna", "Maria").replace("3", "7").replace("Peter", "Hugo"),
                 "Digits 3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 of pi", "x " + items[0] + " y", None, ""]
    got = decontamination.contaminated(spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.exact) for r in got) == [(4, 1, False), (5, 2, True), (6, 0, True)]


# ------------------------------------------------------------ host trust

def test_hosts_under_a_shared_suffix_are_strangers(spark):
    rows = [(0, "http://spam.co.net/es/x", ""), (1, "http://other.co.net/a", ""), (2, "http://sub.spam.co.net/b", ""),
            (3, "http://friend.org/", '<a href="http://spam.co.net/es/">'), (4, None, None)]
    got = url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow", 2: "block", 3: "block", 4: "allow"}


def test_ranks_equal_those_of_plain_pagerank(spark):
    links = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "a", 1.0), ("c", "d", 0.5), ("c", "a", 0.5), ("e", "a", 1.0)]
    names = "abcde"
    move = np.zeros((5, 5))
    for src, dst, weight in links:
        move[names.index(dst), names.index(src)] = weight / sum(w for s, _, w in links if s == src)
    start = np.array([0.75, 0, 0.25, 0, 0])
    expected = (1 - url_filters.DAMPING) * np.linalg.inv(np.eye(5) - url_filters.DAMPING * move) @ start
    edges = spark.createDataFrame([("k", *link) for link in links], "kind string, src string, dst string, weight double")
    seeds = spark.createDataFrame([("k", "a", 3), ("k", "c", 1)], "kind string, host string, seed long")
    got = {r.host: r["rank"] for r in url_filters.spread(edges, seeds).collect()}
    assert all(abs(got.get(n, 0) - expected[i]) < 0.002 for i, n in enumerate(names))


# ------------------------------------------------------------ personal data

def test_patterns_read_long_runs_once():
    """The spans equal those of the plain patterns; made-up texts."""
    draw = random.Random(8)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(20_000):
        text = "".join(draw.choice("a1.@_-2 .1") for _ in range(draw.randint(1, 30)))
        for kind, pattern in plain.items():
            found = {"email": personal_data._EMAIL, "ip": personal_data._IP}[kind].finditer(text)
            assert [m.span() for m in found] == [m.span() for m in re.finditer(pattern, text)], text
    begin = time.perf_counter()
    assert personal_data.find("1" * 1_000_000) == [] and personal_data.find("a" * 1_000_000 + " @b.c") == []
    assert time.perf_counter() - begin < 20
