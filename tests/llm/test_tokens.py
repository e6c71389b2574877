"""Transducer token counts against the tokenizer library, on random text and on the documents table."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from vessel_lake.llm import jobs, tokens


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library_on_random_text(spark, tokenizer_json):
    # Made-up text from pieces where the split pattern is delicate.
    rnd = random.Random(1)
    pieces = list("aàbst' '’remvldllREST \n\t  \u0085\x1c 123٣½,.;!<>中文\U0001f600") + ["'s", "'re", "'ll", "<|endoftext|>", "the", " and", "\r\n"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 60))) for _ in range(3000)] + ["", " ", "a" * 5000, " " * 5000, None]
    want = [len(e.ids) for e in Tokenizer.from_str(tokenizer_json).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_tokens, r.n_bytes) for r in tokens.count_tokens(table, tokenizer_json, ["doc_id"]).collect()}
    assert got == {i: (n, len((t or "").encode())) for i, (n, t) in enumerate(zip(want, texts))}


def test_counts_survive_a_full_state_table(tokenizer_json):
    import numpy as np

    small = tokens.Transducer(tokenizer_json, max_states=50)
    for text in ("harbour masters", "anchorages and berths", "harbour masters"):
        data = np.frombuffer(text.encode(), np.uint8)
        want = len(Tokenizer.from_str(tokenizer_json).encode(text).ids)
        assert small.count(data, np.array([0, len(data)])).tolist() == [want]


def test_state_table_stays_bounded_within_one_long_text(tokenizer_json):
    import numpy as np

    # Made-up random letters and digits, as in encoded attachments, with one very long piece.
    rnd = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = "".join(rnd.choices(letters, k=4000)) + "".join(rnd.choices(letters + "0123456789+/", k=20_000))
    small = tokens.Transducer(tokenizer_json, max_states=200)
    data = np.frombuffer(text.encode(), np.uint8)
    assert small.count(data, np.array([0, len(data)])).tolist() == [len(Tokenizer.from_str(tokenizer_json).encode(text).ids)]
    assert len(small._contexts) <= 200


def test_documents_table(spark, sf_small, tokenizer_json):
    texts = pq.read_table(f"{sf_small}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch([t["text"] or "" for t in texts], add_special_tokens=False)
    got = {r.doc_id: r.n_tokens for r in jobs.token_counts(spark, sf_small).collect()}
    assert got == {t["doc_id"]: len(e.ids) for t, e in zip(texts, encoded)}
