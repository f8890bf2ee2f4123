"""Perplexity under a hierarchical Pitman-Yor model of word pairs.

Every word has a restaurant for the words that follow it. Customers are tokens
and every table serves one word. All these restaurants share a parent: each of
their tables sends it a customer. The parent's own base is even over the known
words and one more, which stands for all words never seen.

Seats are sampled by Gibbs steps. A step takes all customers of a word out of
a restaurant and seats them anew, given everyone else: the number of tables is
drawn from its exact distribution; for more than `EXACT` customers it is the
mean of that distribution, rounded up or down at random. Steps of one sweep see the totals of
the sweep before, so Spark runs them side by side. Probabilities are averaged
over the samples after burn-in.

Texts are kept as numbered words in blocks. Blocks send the 64-bit hashes of
their pairs, sorted and packed, to be counted, and get back how often the corpus
uses each; words go the same way. A draw depends only on the pair, the sweep and
the restaurants' totals, so every block that holds a pair seats it alike, and only
words are looked up from sweep to sweep. A pair that the corpus holds once always
has one table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.words import mix, slices, split
from quadro.sources.scratch import discard, save

BLOCK_WORDS = 2_200_000    # in one block, about
PACK_PAIRS = 1_000_000     # seated together, about
SCORED = 200_000           # pairs of a block that are scored at once, so that memory stays small
BURN_IN, SAMPLES = 1, 2
STRENGTH = 1.0
EXACT = 128
_END = np.uint64(0)        # closes every text, and comes before its first word


# ---------------------------------------------------------------- seating

@lru_cache(maxsize=4)
def _partitions(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat n customers (rows) at t
    tables (columns)."""
    log = np.full((EXACT + 1, EXACT + 2), -np.inf)
    log[0, 0] = 0
    for n in range(1, EXACT + 1):
        t = np.arange(1, n + 1)
        with np.errstate(divide="ignore"):
            log[n, t] = np.logaddexp(log[n - 1, t - 1], np.log(np.maximum(n - 1 - discount * t, 0)) + log[n - 1, t])
    return log


def seat(customers: np.ndarray, pull: np.ndarray, draw: np.ndarray, discount: float) -> np.ndarray:
    """Tables of words with `customers` each, where a new table has the weight
    `pull`. `draw` holds one random number from 0 to 1 for each word."""
    log = _partitions(discount)
    tables = np.minimum(customers, 1)
    for n in np.unique(customers[(customers > 1) & (customers <= EXACT)]):
        at = np.flatnonzero(customers == n)
        t = np.arange(1, n + 1)
        weight = log[n, t] + t * np.log(pull[at])[:, None]
        upto = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[at] = 1 + (upto < draw[at, None] * upto[:, -1:]).sum(axis=1)
    many = customers > EXACT
    if many.any():
        # The weights of t tables are the coefficients of exp(pull * (1 - y^discount) / discount) in z = 1 - y.
        # For many customers the y at the saddle point gives their mean.
        n, p = customers[many], pull[many]
        low, high = np.full(len(n), -60.0), np.zeros(len(n))    # of log y
        for _ in range(50):
            middle = (low + high) / 2
            y = np.exp(middle)
            above = (1 - y) * (p * y ** (discount - 1) + (1 - discount) / y) > n - 1
            low, high = np.where(above, middle, low), np.where(above, high, middle)
        extra = p * (1 - np.exp(discount * low)) / discount
        tables[many] = np.minimum(1 + np.floor(extra + draw[many]), n)
    return tables


def _seated(discount: float) -> Callable[..., Column]:
    @F.pandas_udf("long")
    def tables(customers: pd.Series, pull: pd.Series, draw: pd.Series) -> pd.Series:
        return pd.Series(seat(customers.to_numpy(), pull.to_numpy(), draw.to_numpy(), discount))

    return tables


def _draw(*key: Column) -> Column:
    """A number from 0 to 1 that depends on `key` alone."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 52)) / float(1 << 52)


def _pair_tables(keys: np.ndarray, uses: np.ndarray, pull: np.ndarray, sweep: int, discount: float) -> np.ndarray:
    """Tables of the pairs with these hashes in a sweep."""
    return seat(uses, pull, (mix(keys + np.uint64(sweep)) >> np.uint64(11)) / float(1 << 53), discount)


# ---------------------------------------------------------------- packing

def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their lowest bytes first, then the next."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(data: pa.Scalar, n: int) -> np.ndarray:
    raw = pa.decompress(data.as_buffer(), 8 * n, "zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, n).T).view("<u8")[:, 0]


def _keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of word pairs, from those of their words."""
    return mix(mix(context) + word)


def _messages(block: int, bits: int, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes and their values, cut into parts by their first `bits`."""
    cuts = np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(keys)).tolist()
    parts = [(part, lo, hi) for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
    return pa.record_batch({"block": pa.array([block] * len(parts)), "part": pa.array([part for part, _, _ in parts]),
                            "size": pa.array([hi - lo for _, lo, hi in parts]),
                            "keys": pa.array([_pack(np.diff(keys[lo:hi], prepend=np.uint64(0))) for _, lo, hi in parts])}
                           | {name: pa.array([_pack(v[lo:hi]) for _, lo, hi in parts]) for name, v in values.items()})


def _opened(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """The hashes (`keys`) or values of all messages, one after the other."""
    sizes = messages["size"].to_pylist()
    return [np.concatenate([np.cumsum(v, dtype=np.uint64) if name == "keys" else v.astype(np.int64)
                            for v in map(_unpack, messages[name], sizes)]) for name in names]


# ----------------------------------------------------------------- blocks

def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, held_out, text) as blocks of numbered words, frequent
    words first. Equally frequent ones are in the order of their hashes, which
    are stored as differences."""
    number = size = 0
    parts: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]] = []

    def close() -> pa.RecordBatch:
        words, codes, uses = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True, return_counts=True)
        uses[0] = len(codes)                       # the end of a text gets number 0
        order = np.argsort(-uses, kind="stable")
        lengths = np.concatenate([p[2] for p in parts])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.record_batch([
            pa.array([TaskContext.get().partitionId() << 32 | number]), one(pa.concat_arrays([p[0] for p in parts])),
            one(pa.concat_arrays([p[1] for p in parts])), one(pa.array(lengths)), pa.array([len(codes)]),
            pa.array([len(words)]), pa.array([_pack(np.diff(words[order], prepend=_END))]), pa.array([_pack(np.argsort(order)[codes])])],
            ["block", "ids", "held", "lengths", "tokens", "distinct", "words", "codes"])

    for part in (b.slice(lo, hi - lo) for b in batches for lo, hi in slices(b.column(2))):
        words = split(part.column(2), fold_case=True)
        tokens = np.insert(words.hash, words.first[1:], _END)
        parts.append((part.column(0), part.column(1), np.diff(words.first) + 1, tokens))
        size += len(tokens)
        if size >= BLOCK_WORDS:
            yield close()
            parts.clear()
            number, size = number + 1, 0
    if parts:
        yield close()


class _Block:
    """A block's distinct words, its tokens as their numbers, and its distinct
    pairs of neighbours in the order of their hashes."""

    def __init__(self, table: pa.Table | pa.RecordBatch, row: int = 0) -> None:
        cell = {name: table[name][row] for name in ("block", "ids", "held", "lengths", "tokens", "distinct", "words", "codes")}
        self.number = cell["block"].as_py()
        self.ids, self.held = cell["ids"].values, cell["held"].values
        self.lengths = cell["lengths"].values.to_numpy()
        self.words = np.cumsum(_unpack(cell["words"], cell["distinct"].as_py()), dtype=np.uint64)
        self.codes = _unpack(cell["codes"], cell["tokens"].as_py()).astype(np.int32)
        self.trained = np.repeat(~self.held.to_numpy(zero_copy_only=False), self.lengths)
        before = np.append(np.int32(0), self.codes[:-1])
        self.keys, self.pair = np.unique(_keys(self.words[before], self.words[self.codes]), return_inverse=True)
        self.context, self.word = np.empty((2, len(self.keys)), np.int32)
        self.context[self.pair], self.word[self.pair] = before, self.codes
        self.order = np.argsort(self.words)


def _pairs_used(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs of each block, and how often its training texts use them."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (_Block(batch, row) for batch in batches for row in range(batch.num_rows)):
            yield _messages(b.number, bits, b.keys, uses=np.bincount(b.pair[b.trained], minlength=len(b.keys)))

    return ask


def _pair_totals(messages: pa.Table) -> pa.Table:
    """How often all blocks use the pairs of one part: twice that number, and
    one more for the one block that speaks for the pair."""
    keys, uses = _opened(messages, "keys", "uses")
    distinct, pair = np.unique(keys, return_inverse=True)
    speaker = np.empty(len(distinct), np.int64)
    speaker[pair] = np.arange(len(pair))
    total = np.bincount(pair, uses).astype(np.int64)[pair] * 2
    total[speaker] += 1
    ends = np.cumsum(messages["size"].to_numpy())[:-1]
    return messages.select(["block", "part", "size"]).append_column("totals", pa.array([_pack(t) for t in np.split(total, ends)]))


def _counts(bits: int, blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """The words of a block: their uses, and how many pairs they begin (after)
    and end (before). The first row also has the pairs used more than once, and
    how many are used once and twice. Only one block tells of a pair."""
    b = _Block(blocks)
    total, = _opened(totals.sort_by("part"), "totals")
    uses, speaks = total >> 1, total & 1 > 0
    used, again = np.flatnonzero(speaks & (uses > 0)), np.flatnonzero(speaks & (uses > 1))
    count = lambda words: np.bincount(words, minlength=len(b.words))[b.order]
    words = _messages(b.number, bits, b.words[b.order], uses=count(b.codes[b.trained]), after=count(b.context[used]), before=count(b.word[used]))
    hashes, rest = b.words.view(np.int64), words.num_rows - 1
    for name, values in (("contexts", hashes[b.context[again]]), ("seconds", hashes[b.word[again]]), ("customers", uses[again])):
        words = words.append_column(name, pa.ListArray.from_arrays(pa.array([0] + [len(again)] * (rest + 1), pa.int32()), values))
    for name, n in (("once", (uses[used] == 1).sum()), ("twice", (uses[used] == 2).sum())):
        words = words.append_column(name, pa.array([int(n)] + [0] * rest))
    return pa.Table.from_batches([words])


def _word_sums(messages: pa.Table) -> pa.Table:
    keys, *values = _opened(messages, "keys", "uses", "after", "before")
    words, word = np.unique(keys, return_inverse=True)
    return pa.table([words.view(np.int64), *[np.bincount(word, v).astype(np.int64) for v in values]], ["word", "uses", "after", "before"])


# ---------------------------------------------------------------- sampling

def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (context, word, uses, blocks) as packs of many pairs."""
    number = size = 0
    parts: list[pa.RecordBatch] = []

    def close() -> pa.RecordBatch:
        context, word, uses, blocks = (np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(4))
        words, codes = np.unique(np.concatenate([context, word]), return_inverse=True)
        return pa.record_batch([pa.array([TaskContext.get().partitionId() << 32 | number]), pa.array([words], pa.list_(pa.int64())), pa.array([size]),
                                *[pa.array([_pack(c)]) for c in (codes[:size], codes[size:], uses, blocks)]],
                               ["pack", "words", "pairs", "context", "word", "uses", "blocks"])

    for batch in batches:
        parts.append(batch)
        size += batch.num_rows
        if size >= PACK_PAIRS:
            yield close()
            parts.clear()
            number, size = number + 1, 0
    if size:
        yield close()


class _Pack:
    def __init__(self, table: pa.Table | pa.RecordBatch, row: int = 0) -> None:
        self.words = table["words"][row].values.to_numpy()
        n = table["pairs"][row].as_py()
        self.context, self.word, self.uses, self.blocks = (_unpack(table[c][row], n).astype(np.int64) for c in ("context", "word", "uses", "blocks"))
        words = self.words.view(np.uint64)
        self.keys = _keys(words[self.context], words[self.word])

    def more(self, tables: np.ndarray) -> pa.RecordBatch:
        """Tables beyond those that the words' counts have: in each word's own
        restaurant, and sent to the parent for it."""
        sums = lambda word: np.bincount(word, tables - self.blocks, len(self.words)).astype(np.int64)
        return pa.record_batch({"word": self.words, "own": sums(self.context), "sent": sums(self.word)})


def _at_one_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for p in (_Pack(batch, row) for batch in batches for row in range(batch.num_rows)):
        yield p.more(np.minimum(p.uses, 1))


def _by_place(words: pa.Table, column: str) -> np.ndarray:
    return words[column].to_numpy()[np.argsort(words["at"].to_numpy())]


def _reseated(sweep: int, discount: float, packs: pa.Table, words: pa.Table) -> pa.Table:
    p = _Pack(packs)
    pull, chance = _by_place(words, "pull").astype(float), _by_place(words, "chance").astype(float)
    return pa.Table.from_batches([p.more(_pair_tables(p.keys, p.uses, pull[p.context] * chance[p.word], sweep, discount))])


def _own(keys: np.ndarray, uses: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
    """What the customers of pairs weigh on average over the samples. `pull`
    has a row for each pair: the weight of a new table before the first sample
    and in each."""
    own = np.where(uses > 0, uses - discount, 0.0)
    many = np.flatnonzero(uses > 1)
    tables = sum(_pair_tables(keys[many], uses[many], pull[many, s], BURN_IN + 1 + s, discount) for s in range(SAMPLES))
    own[many] = uses[many] - discount / SAMPLES * tables
    return own


def _history() -> Column:
    """`pull` of a word before the first sample and in each, then `chance`."""
    states = F.concat(F.array("start"), "samples")
    return F.concat(states["pull"], states["chance"]).alias("history")


def _states(history: pa.ChunkedArray) -> np.ndarray:
    return history.combine_chunks().flatten().to_numpy().reshape(-1, 2 * (SAMPLES + 1))


def _weighed(discount: float, packs: pa.Table, words: pa.Table) -> pa.Table:
    p = _Pack(packs)
    pull, chance = np.split(_states(words["history"])[np.argsort(words["at"].to_numpy())].astype(float), 2, axis=1)
    return pa.table({"context": p.words[p.context], "word": p.words[p.word], "uses": p.uses,
                     "own": _own(p.keys, p.uses, pull[p.context] * chance[p.word], discount)})


def _restaurants(words: DataFrame, more: DataFrame, known: int, discount: float, parent_tables: int, sweep: int) -> tuple[DataFrame, int, DataFrame]:
    """`words` with the tables of their own restaurants as `pull`, the weight
    of a new table there, and their probability in the parent as `chance`;
    also the parent's number of tables, and the saved table behind it all."""
    change = more.groupBy("word").agg(F.sum("own").alias("own"), F.sum("sent").alias("sent"))
    base = lambda tables: F.lit((STRENGTH + discount * tables) / (known + 1))
    seats = save(words.join(change, "word", "left")
                 .withColumn("own", F.col("after") + F.coalesce("own", F.lit(0)))
                 .withColumn("sent", F.col("before") + F.coalesce("sent", F.lit(0)))
                 .withColumn("tables", _seated(discount)("sent", base(parent_tables), _draw(F.col("word"), F.lit(sweep)))), "seats")
    sent, tables = seats.agg(F.coalesce(F.sum("sent"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
    return seats.select(*words.columns, (STRENGTH + discount * F.col("own")).cast("float").alias("pull"),
                        ((F.col("sent") - discount * F.col("tables") + base(tables)) / (STRENGTH + sent)).cast("float").alias("chance")), tables, seats


def sample(words: DataFrame, pairs: DataFrame, known: int, discount: float) -> tuple[DataFrame, DataFrame]:
    """Seats the customers of `pairs` (context, word, uses, blocks) sweep by
    sweep; `after` and `before` of `words` count a pair `blocks` times. Returns
    `words` with `samples` of (pull, chance) and the `start` before them, and
    `pairs` with `own`, what their customers weigh on average."""
    packs = save(pairs.select("context", "word", "uses", F.col("blocks").cast("long")).mapInArrow(
        _packs, "pack long, words array<long>, pairs long, context binary, word binary, uses binary, blocks binary"), "packs")
    places = packs.select(F.col("pack").alias("pack"), F.posexplode("words").alias("at", "word"))
    more = "word long, own long, sent long"
    with_words = lambda seats: packs.groupBy("pack").cogroup(places.join(seats, "word").drop("word").groupBy("pack"))
    now = F.struct("pull", "chance")
    seats, parent_tables, saved = _restaurants(words, packs.mapInArrow(_at_one_table, more), known, discount, known, 0)
    seats = seats.withColumn("samples", F.array().cast("array<struct<pull:float,chance:float>>"))
    for sweep in range(1, BURN_IN + SAMPLES + 1):
        if sweep == BURN_IN + 1:
            seats = seats.withColumn("start", now)
        drawn = with_words(seats.select("word", "pull", "chance")).applyInArrow(partial(_reseated, sweep, discount), more)
        last = saved
        seats, parent_tables, saved = _restaurants(seats.drop("pull", "chance"), drawn, known, discount, parent_tables, sweep)
        discard(last)
        if sweep > BURN_IN:
            seats = seats.withColumn("samples", F.concat("samples", F.array(now)))
    seats = seats.drop("pull", "chance")
    return seats, with_words(seats.select("word", _history())).applyInArrow(
        partial(_weighed, discount), "context long, word long, uses long, own double")


# ----------------------------------------------------------------- scoring

def _word_states(messages: pa.Table, words: pa.Table) -> pa.Table:
    """Uses and history of the words of one part, for every block that asks.
    Rare words share few histories, so each is sent once."""
    known = words["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    uses, (states, state) = words["uses"].to_numpy(), np.unique(_states(words["history"]), axis=0, return_inverse=True)
    keys, = _opened(messages, "keys")
    at = np.split(order[np.searchsorted(known[order], keys)], np.cumsum(messages["size"].to_numpy())[:-1])
    sent = [np.unique(state[a], return_inverse=True) for a in at]
    return (messages.select(["block", "part", "size"]).append_column("uses", pa.array([_pack(uses[a]) for a in at]))
            .append_column("states", pa.array([states[own].tobytes() for own, _ in sent]))
            .append_column("state", pa.array([_pack(which) for _, which in sent])))


def _score(tokens: int, known: int, discount: float, blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """One row for each document of a block, given what its words and its
    pairs got."""
    b = _Block(blocks)
    answers = answers.sort_by("part")
    of_words, of_pairs = answers.filter(pa.compute.is_null(answers["totals"])), answers.filter(pa.compute.is_valid(answers["totals"]))
    uses, states = np.empty(len(b.words), np.int64), np.empty((len(b.words), 2 * (SAMPLES + 1)))
    uses[b.order], = _opened(of_words, "uses")
    states[b.order] = np.concatenate([np.frombuffer(x.as_buffer(), np.float32).reshape(-1, states.shape[1])[_unpack(which, n)]
                                      for x, which, n in zip(of_words["states"], of_words["state"], of_words["size"].to_pylist())])
    pull, chance = np.split(states, 2, axis=1)
    pair_uses, score = _opened(of_pairs, "totals")[0] >> 1, np.empty(len(b.keys))
    for at in (slice(lo, lo + SCORED) for lo in range(0, len(score), SCORED)):
        weight = pull[b.context[at]] * chance[b.word[at]]
        own = _own(b.keys[at], pair_uses[at], weight, discount)
        score[at] = np.log10((own + weight[:, 1:].mean(axis=1)) / (STRENGTH + uses[b.context[at]]))
    first = np.cumsum(b.lengths) - b.lengths
    sums = lambda values: np.add.reduceat(values, first)
    return pa.table({"doc_id": b.ids, "held_out": b.held, "n_tokens": b.lengths, "n_known": sums((uses > 0)[b.codes].astype(np.int64)),
                     "train_tokens": np.full(len(first), tokens), "base_score": sums(np.log10((uses + 1) / (tokens + known + 1))[b.codes]),
                     "score": sums(score[b.pair])})


def score_documents(documents: DataFrame) -> DataFrame:
    """For every row of `documents` (doc_id, text): held_out (one in seven,
    not trained on), n_tokens with the end of the text, n_known of them seen
    in training, train_tokens, base_score (add-one unigrams) and score, both
    log10 of the text's probability. Perplexity is 10^(-score / n_tokens).

    A-Z count as a-z; NULL counts as empty. Repeated rows are texts of their
    own. Without training texts every token is unknown; without rows there
    are no results. Other columns are ignored."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    blocks = save(documents.select(F.col("doc_id").cast("long"), held.alias("held"), "text").mapInArrow(
        _blocks, "block long, ids array<long>, held array<boolean>, lengths array<long>, tokens long, distinct long, words binary, codes binary"), "blocks")
    size = blocks.agg(F.sum("tokens")).first()[0] or 0
    bits = max(1, (size // BLOCK_WORDS).bit_length() - 1)
    message = "block long, part long, size long, "
    totals = save(blocks.mapInArrow(_pairs_used(bits), message + "keys binary, uses binary").groupBy("part")
                  .applyInArrow(_pair_totals, message + "totals binary"), "totals")
    counts = save(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        partial(_counts, bits), message + "keys binary, uses binary, after binary, before binary, "
        "contexts array<long>, seconds array<long>, customers array<long>, once long, twice long"), "counts")
    words = save(counts.select("part", "size", "keys", "uses", "after", "before").groupBy("part")
                 .applyInArrow(_word_sums, "word long, uses long, after long, before long"), "words")
    tokens, known = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0)).first()
    once, twice = counts.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    again = counts.select(F.explode(F.arrays_zip("contexts", "seconds", "customers")).alias("p")).select(
        F.col("p.contexts").alias("context"), F.col("p.seconds").alias("word"), F.col("p.customers").alias("uses"), F.lit(1).alias("blocks"))
    counted, (words, _) = words, sample(words, again, known, discount)
    discard(counted)

    part = F.shiftrightunsigned("word", 64 - bits).alias("part")
    states = (counts.select("block", "part", "size", "keys").groupBy("part").cogroup(words.select("word", "uses", _history(), part).groupBy("part"))
              .applyInArrow(_word_states, message + "uses binary, states binary, state binary"))
    return (blocks.groupBy("block").cogroup(states.unionByName(totals, allowMissingColumns=True).groupBy("block"))
            .applyInArrow(partial(_score, tokens, known, discount), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                          "train_tokens long, base_score double, score double"))
