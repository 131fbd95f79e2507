"""Byte-level tokens against those of the public library; all texts are made up."""

import random

import numpy as np
import pytest
import tiktoken

from harvestlake.llm import byte_bpe
from harvestlake.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.ByteEncoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.WORDS.pattern, mergeable_ranks=encoder.ranks, special_tokens={})


def test_texts_have_the_library_s_tokens(encoder, library):
    texts = [None, "", " ", "a", "  a \n\n b\t c  ", "don't 'll I'm", "é 😀 word\x1c\x1d a\x85b　c", "<|endoftext|>", "\0a\0",
             " " * 999 + "x", "x" * 50_000, "-" * 3001, "abcdefg" * 900, "возможность ありがとうございました"]
    ids, decoded = encoder.encode(texts)
    assert ids.to_pylist() == [np.array(library.encode_ordinary(t or ""), "<u4").tobytes() for t in texts]
    assert decoded.to_pylist() == [(t or "").encode() for t in texts]


@pytest.mark.parametrize("longest", [12, 24, 240])
def test_long_words_are_joined_from_windows(encoder, library, longest):
    pick = random.Random(longest)
    words = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 90))).encode()
             for letters in ("ab", "aeiou ", "the in", "xX-", "éñ", "ints") for _ in range(80)]
    ids, begins = encoder.encode_words(words, longest)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [library._encode_single_piece(w) for w in words]


def test_token_ids_and_bytes_of_documents(spark, library):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.token_ids), bytes(r.decoded)) for r in
           byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    assert got == {1: (np.array(library.encode_ordinary("Two words"), "<u4").tobytes(), b"Two words"), 2: (b"", b"")}
