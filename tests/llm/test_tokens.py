"""Token counts and ids equal those of the encoding libraries, text by text."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlab.llm import byte_pairs, token_counts
from creditlab.llm.batches import tokenizer_file
from creditlab.llm.pretokens import PATTERN, split
from rows import documents, odd_texts


def texts() -> list[str | None]:
    draw = random.Random(2)
    signs = "aabbcc bcabcab'st \n\t\r  é漢字🙂\x1c\x85²½٣१ǅ_-!?0123" + "\U0001e6c0\u088f"
    made = ["".join(draw.choices(signs, k=draw.randint(0, 200))) for _ in range(300)]
    return [*odd_texts(), *made, "a" * 3_000, "don't we'll <|endoftext|> stop", " " * 50]


def test_pieces_join_to_the_text():
    assert all("".join(split(text or "")) == (text or "") for text in texts())


def test_counts_equal_the_library(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    found = {row.doc_id: row for row in token_counts.token_counts(documents(spark, texts()), content).collect()}
    for key, text in enumerate(texts()):
        assert found[key].n_tokens == len(library.encode(text or "", add_special_tokens=False))
        assert found[key].n_bytes == len((text or "").encode())


def test_no_text_is_read_before_the_counts_are(spark):
    unreadable = documents(spark, ["x"]).withColumn("text", F.raise_error(F.lit("read")).cast("string"))
    assert token_counts.token_counts(unreadable, tokenizer_file("byte_bpe_50k.json")).columns == ["doc_id", "n_bytes", "n_tokens"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(content)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(documents(spark, texts()), content), content)
    rows = {row.doc_id: row for row in found.collect()}
    for key, text in enumerate(texts()):
        assert rows[key].ids == library.encode_ordinary(text or "")
        assert rows[key].decoded == (text or "").encode()


def test_a_pair_of_lower_rank_merges_before_the_next_place():
    """`bcb` ranks below `bc`, so it must form before the second `bc` does."""
    ranks = {bytes([i]): i for i in range(256)} | {b"bcb": 300, b"bc": 301}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("bcbc", "abcbcbc", "bcbcbcb", "bc" * 80):
        assert encoded(ranks, [text]) == [library.encode_ordinary(text)]


def encoded(ranks: dict[bytes, int], texts: list[str]) -> list[list[int]]:
    ids, sizes = byte_pairs.MergeReplay(ranks).encode(texts)
    return [each.tolist() for each in np.split(ids, np.cumsum(sizes)[:-1])]


def test_long_words_equal_the_library():
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    long = ["".join(draw.choices("etaoinsé", k=size)) for size in (99, 100, 101, 3_000, 3_000)] + ["a" * 3_000, "", "12" * 700]
    assert encoded(ranks, long) == [library.encode_ordinary(text) for text in long]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_empty_table(spark, name):
    empty = documents(spark, ["x"]).where("false")
    assert token_counts.token_counts(empty, tokenizer_file(name)).count() == 0
    assert byte_pairs.encode(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
