"""Counts the tokens of every document without encoding whole texts.

A byte-level BPE encodes each pre-token on its own, so a text's count is the sum over its
pre-tokens. Each worker encodes a pre-token once and keeps its length in a bounded cache. No
pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from creditlab.llm.batches import Recent, map_texts
from creditlab.llm.pretokens import split

# Lengths that a worker keeps. It sets the speed only: a pre-token that is not kept is encoded again.
CACHE_ENTRIES = 400_000

_workers: dict[int, "Counter"] = {}


class Counter:
    """Token counts by one tokenizer file, with a bounded cache of pre-token lengths."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(content.decode())
        said = json.loads(content)
        self.added = [token["content"] for token in said.get("added_tokens") or []]
        split_by = said.get("pre_tokenizer") or {}
        self.by_pre_token = (
            split_by.get("type") == "ByteLevel" and split_by.get("use_regex", True)
            and not split_by.get("add_prefix_space") and not said.get("normalizer")
        )
        self.cache = Recent(CACHE_ENTRIES)

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        """The library's count for each text; special strings in a text count as the library has them."""
        if not self.by_pre_token:
            return self.encoded(texts)
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.added)]
        pieces = [split(text) for text in texts]
        known = self.cache.holding(pieces, self.encoded)
        counts = [sum(map(known.__getitem__, each)) for each in pieces]
        for i, count in zip(whole, self.encoded([texts[i] for i in whole])):
            counts[i] = count
        return counts


def token_counts(docs: DataFrame, content: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, `n_bytes` of UTF-8 and `n_tokens` by the tokenizer file's `content`.

    A null or empty text has no bytes and no tokens. Repeated rows and null keys each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    label = hash(content)

    def work(texts: list[str]) -> list:
        if label not in _workers:
            _workers.clear()
            _workers[label] = Counter(shared.value)
        return [[len(text.encode()) for text in texts], _workers[label].counts(texts)]

    return map_texts(docs, key, text, {"n_bytes": ("long", pa.int64()), "n_tokens": ("long", pa.int64())}, work)
