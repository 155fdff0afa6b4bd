"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken

from pricewatch.llm.bpe import MULTILINGUAL_RANKS, SPLIT_PATTERN, ByteBpe
from pricewatch.llm.jobs import tokenize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoding(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts():
    rng = random.Random(4)
    characters = [chr(code) for code in range(0x3FFFF) if not 0xD800 <= code < 0xE000]
    snippets = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "'s",
        "'LL",
        "aaaaaaa",
        "<unk>",
        "<|endoftext|>",
        "▁",
        "7",
    ]
    for _ in range(200):
        alphabet = (
            rng.sample(characters, 8) + rng.sample(characters[:0x600], 8) + snippets
        )
        yield "".join(rng.choices(alphabet, k=100))
    yield "a࢏'s \U000323b0's 1\U00011de0's"


def test_token_ids_and_decoded_bytes_match_tiktoken(documents):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    encoding = make_tiktoken_encoding(
        [base64.b64decode(line.split()[0]) for line in lines]
    )
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(generate_edge_case_texts(), start=100)]
    expected = []
    for doc_id, text in rows:
        token_ids = encoding.encode_ordinary(text or "")
        hash_inputs = (",".join(map(str, token_ids)), text or "")
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(token_ids), *digests, token_ids))
    assert_same_rows(tokenize(documents(rows)), expected)


def test_lower_ranks_merge_first_and_exact_token_matches_skip_merging(documents):
    tokens = [*BYTE_TOKENS, b"bc", b"ab", b"aa", b"xyz"]
    text = "abc,aaa,xyz,xyzx"
    [(token_ids,)] = (
        documents([(1, text)]).select(ByteBpe(tokens).encode("text")).collect()
    )
    assert token_ids == make_tiktoken_encoding(tokens).encode_ordinary(text)
    assert token_ids[:7] == [97, 256, 44, 258, 97, 44, 259]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [255]]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in id_lists], "ids array<int>"
    )
    decoded = [
        value for (value,) in df.select(ByteBpe(BYTE_TOKENS).decode("ids")).collect()
    ]
    assert decoded == [b"hi", b"", None, None, None, None, b"\xff"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        ByteBpe(BYTE_TOKENS[1:])


def test_empty_input_returns_no_rows(documents):
    assert tokenize(documents([])).collect() == []
