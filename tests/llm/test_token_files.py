"""Token files hold exactly what the tokenizer gives."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quadro.llm import token_files, wavelet

TEXTS = ["", "a", "\n", "\n\n b", "a  b", "x \n y", "don't we're 12's", " lead", "trail ", "tab\ty", "é ñ 中文 字", "a\n\nb\nc d",
         "q <|endoftext|> z", "no\u00a0break", "next\u0085line", "zero\u200bwidth\nx", "one two two two\nthree", None, "long " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def plain(path, text):
    t = Tokenizer.from_file(path)
    return t.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(path):
    encoder = token_files.Encoder(path)
    for texts in (TEXTS, TEXTS[::-1], ["one\ntwo three", "three one"], []):
        tokens, ends = encoder.ids(pa.array(texts, pa.string()))
        assert [p.tolist() for p in np.split(tokens, ends)[:-1]] == [plain(path, t) for t in texts]


def test_round_trip_through_files(spark, path, monkeypatch):
    docs = spark.createDataFrame([(10 - i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    got = token_files.tokenized_documents(docs).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(got, reversed(TEXTS)):
        ids = plain(path, text) + [token_files.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == len(TEXTS)
    assert token_files.tokenized_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[0], [5] * 700, [1, 0, 3, 2, 65535, 65536, 7] * 300])
def test_wavelet_matrix(values):
    values = np.array(values, np.uint32)
    data = wavelet.to_bytes(values, [4, 9], [1, len(values)])
    matrix, ids, ends = wavelet.from_bytes(data)
    assert (matrix.values() == values).all() and ids.tolist() == [4, 9] and ends.tolist() == [1, len(values)]
    for at in (0, len(values) // 2, len(values) - 1):
        v = int(values[at])
        assert matrix.access(at) == v
        assert matrix.rank(v, at) == (values[:at] == v).sum()
        assert matrix.select(v, matrix.rank(v, at)) == at
    assert matrix.select(int(values[0]), len(values)) == -1
    assert matrix.rank(1 << 20, len(values)) == 0
