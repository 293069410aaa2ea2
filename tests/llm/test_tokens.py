"""Token ids of texts that differ in case and white space, against the tokenizers library. All texts are made up."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketry.llm.jobs import tokenizer_file
from basketry.llm.tokens import ChunkEncoder, library_encoder

PIECES = [*"AHJTWYIKSahjtw", "̱", "̌", "̈", "́", "é", "É", "İ", "Σ", "漢", "'S", "'ll", "!", ".", "7",
          " ", "  ", "\t", "\n", "\x0b", "\x0c", "\r\n", " ", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    choose = random.Random(3)
    texts = ["".join(choose.choices(PIECES[: choose.choice([len(PIECES), -3])], k=choose.randrange(12))) for _ in range(20_000)]
    ids, sizes = library_encoder(tokenizer_file(name))(pa.array(texts))
    want = [x.ids for x in Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, want))
    assert ids.tolist() == [x for found in want for x in found]


def test_chunks_that_differ_in_case_and_space_are_encoded_once():
    texts = pa.array(["one Two\ttwo\nTWO", "One tWo"])
    assert library_encoder(tokenizer_file("word_bpe_49k.json")).folds
    assert not library_encoder(tokenizer_file("byte_bpe_50k.json")).folds
    for folds, want in ((True, ["one", " two"]), (False, ["one", " Two", "\ttwo", "\nTWO", "One", " tWo"])):
        encoded = []
        encoder = ChunkEncoder(lambda chunks: encoded.extend(chunks) or [[1]] * len(chunks), folds)
        assert encoder(texts)[1].tolist() == [4, 2]
        assert encoded == want


def test_known_words_are_encoded_in_little_memory():
    encoder = ChunkEncoder(lambda chunks: [[1, 2]] * len(chunks), folds=True)
    texts = pa.array(["Some words, again " * 50_000])
    want = encoder(texts)[1].tolist()
    tracemalloc.start()
    try:
        assert encoder(texts)[1].tolist() == want
        assert tracemalloc.get_traced_memory()[1] < 12 * texts.nbytes
    finally:
        tracemalloc.stop()
