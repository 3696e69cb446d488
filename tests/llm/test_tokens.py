"""Encodings are compared with the tokenizers library's own."""

import os
import random

import pytest
from tokenizers import Tokenizer

from itinera.llm import tokens

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_joined_pieces_equal_the_whole_encoding(ranks, reference):
    """Random texts, unbroken runs among them, cut at every kind of place."""
    codec, rng = tokens._codec(ranks), random.Random(5)
    parts = ["the", " ", "  ", "\n\n", "'s", "'re", "é", "ß", "日本", "🙂", "1234", "!!", "'", "<|endoftext|>", "ababab"]
    for case in range(300):
        text = "".join(rng.choices(parts if case % 3 else ["a", "b", "é", "th"], k=rng.randint(1, 400)))
        leaves = [tokens.encode_text(codec, t) for t in tokens.halves(text, rng.choice([7, 40, 100]))]
        assert tokens.join_tree(codec, leaves) == reference.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_a_table(spark, ranks, reference):
    long_text = "Sentences, of some length. " * 60 + "x" * 3000 + " end <|endoftext|>"
    texts = [None, "", " ", "Zwei  Wörter\n", long_text, long_text, "a" * 999]
    docs = spark.createDataFrame([(i // 2, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = tokens.decode(tokens.encode(docs, ranks, leaf_chars=100), ranks).collect()
    assert sorted((r.text or "", r.decoded) for r in rows) == sorted((t or "", t or "") for t in texts)
    assert all(r.ids == reference.encode(r.text or "", add_special_tokens=False).ids for r in rows)
    assert tokens.token_digests(docs.limit(0), ranks).count() == 0
