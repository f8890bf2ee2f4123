"""Token ids of a corpus in searchable, compressed shard files.

Documents are range-partitioned by id, encoded, and written as wavelet
matrices, each file complete in itself. Files are written under a temporary
name and renamed, so a repeated task leaves the same files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadro.llm import wavelet
from quadro.llm.words import slices
from quadro.sources.scratch import fresh_path, save

END_ID = 2
FILE_TOKENS = 8_000_000    # a file is closed once it holds this many
CACHED_WORDS = 1_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"


class Encoder:
    """Encodes with a byte-level BPE tokenizer, remembering words.

    Such a tokenizer never merges across the start of a word or a line, so a
    text of plain lines with single spaces equals the sum of its words. Each
    distinct word is looked up once per call and its ids are copied to all its
    places. New words are encoded together and told apart by the space or line
    break that only the first token of each can hold. Any other text, and one
    that names a special token, is encoded in one go."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_IRREGULAR, *special])
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.line_end = self._encode("\n")
        self._forget()

    def _forget(self) -> None:
        """Known words: their numbers, and where the ids of each begin in `tokens`."""
        self.known = {"\n": 0}
        self.tokens, self.begin = self.line_end, np.array([0, len(self.line_end)])

    def _encode(self, text: str) -> np.ndarray:
        # The batch call skips character offsets, which nothing here needs.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Adds words; one that opens a line has the line break before it."""
        opening = [w for w in words if w[0] == "\n"]
        inner = [w for w in words if w[0] != "\n"]
        for group, text in ((opening, "".join(opening)), (inner, " " + " ".join(inner))):
            if group:
                ids = self._encode(text)
                starts = np.flatnonzero(ids == self.line_end[0] if group is opening else self.opens_word[ids])
                self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
                self.begin = np.concatenate([self.begin, len(self.tokens) + np.append(starts[1:], len(ids))])
                self.tokens = np.concatenate([self.tokens, ids])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where those of each text
        end; NULL has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, self.whole)
        first, none = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
        lines = pc.replace_substring(pc.if_else(whole, none, texts), "\n", " \n")
        words = pc.split_pattern(pc.binary_join_element_wise(first, lines, none), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        begin, size = self.begin[word], self.begin[word + 1] - self.begin[word]
        bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
        # No line break stands before the first word of a text.
        begin[bounds[:-1]] += 1
        size[bounds[:-1]] -= 1
        end = np.cumsum(size)
        tokens = self.tokens[np.repeat(begin - end + size, size) + np.arange(size.sum())]
        ends = np.concatenate([[0], end])[bounds[1:]]
        if pc.any(whole).as_py():
            parts = np.split(tokens, ends[:-1])
            for i in np.flatnonzero(whole):
                parts[i] = self._encode(texts[int(i)].as_py())
            tokens, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        return tokens, ends


#: Empty lines, spaces that are not single between two words, and white space or control characters of other kinds.
_IRREGULAR = r"^ | $|  |\n | \n|\n\n|^\n|\n$|[^\PZ ]|[^\PC\n]"


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so that tasks share its words."""
    return Encoder(path)


def _write(uri: str, data: bytes) -> None:
    """Write a file so that it appears whole or not at all."""
    files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, path)


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encodes every text of `documents` (doc_id, text) with the tokenizer
    file, appends `end_id`, and writes the ids to shard files in `folder` by
    ascending doc_id. Returns (file, documents, tokens); file names sort in
    the order of their contents. NULL texts count as empty; rows without
    doc_id are left out. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        ends: list[np.ndarray] = []
        tokens: list[np.ndarray] = []
        total = 0

        def close() -> pa.RecordBatch:
            nonlocal number, total
            name = f"tokens-{part:06d}-{number:06d}.wm"
            doc_ids = np.concatenate(ids)
            _write(f"{folder}/{name}", wavelet.to_bytes(np.concatenate(tokens), doc_ids, np.concatenate(ends)))
            row = pa.record_batch([[name], [len(doc_ids)], [total]], ["file", "documents", "tokens"])
            number, total = number + 1, 0
            ids.clear(), ends.clear(), tokens.clear()
            return row

        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                encoded, at = encoder(tokenizer).ids(batch.column(1).slice(lo, hi - lo))
                ids.append(batch.column(0).slice(lo, hi - lo).to_numpy())
                tokens.append(np.insert(encoded, at, end_id))
                ends.append(total + at + np.arange(1, hi - lo + 1))
                total += len(tokens[-1])
                if total >= FILE_TOKENS:
                    yield close()
        if ids:
            yield close()

    ordered = (documents.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return save(ordered.mapInArrow(run, "file string, documents long, tokens long"), "token_files")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            matrix, doc_ids, ends = wavelet.from_bytes(content.as_buffer())
            tokens = memoryview(matrix.values().astype("<u4")).cast("B")
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            crc = [zlib.crc32(tokens[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.record_batch([pa.array([path.as_py().rsplit("/", 1)[-1]] * len(crc)), pa.array(doc_ids), pa.array(starts),
                                   pa.array(ends - starts), pa.array(crc, pa.int64())],
                                  ["file", "doc_id", "offset", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and the
    CRC-32 of the ids of every document in the shard files of `folder`.
    `files` is what `write_tokens` returned: one row per file."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(F.col("file").alias("name"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    contents = (spark.read.format("binaryFile").option("pathGlobFilter", "*.wm").load(folder).select("path", "content")
                .mapInArrow(_digests, "file string, doc_id long, offset long, n_tokens long, ids_crc32 long"))
    return (contents.join(F.broadcast(offsets), F.col("file") == F.col("name"))
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token files of all documents to a fresh shared folder and
    returns what they hold. The folder with tokenizer files defaults to the
    environment variable TOKENIZER_DIR."""
    spark = documents.sparkSession
    folder = fresh_path(spark, "tokens")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_tokens(documents, path, folder)
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_tokens(spark, folder, files)
