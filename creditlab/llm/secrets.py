"""Finds credentials in texts: known forms by pattern, others by how random their characters are.

Two character models give the chance of each character after the one before, in random strings and
in ordinary words. A long string is a secret if it is much likelier as a random one.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditlab.llm.batches import importable, map_texts, replace_texts

# Known forms, in the order in which spans with one start are listed.
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
ASSIGN_LENGTH = 12

# Strings that are judged by their characters, and the letters and digits they may hold.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{2,}")
SYMBOLS = string.ascii_letters + string.digits + "+/_=-"

# Random strings that train the model of secrets.
RANDOM_STRINGS = 5_000

# How much likelier a secret is as a random string: e to this power.
MARGIN = 12.0

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def plain_case(word: str) -> str:
    """Words in capitals count as in small letters."""
    return word.lower() if word.isupper() else word


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms as start, number of the kind, end."""
    small = text.lower()
    found = []
    if any(name in small for name in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def without_known(text: str) -> str:
    """The text with a space in place of each known secret."""
    kept, at = [], 0
    for start, _, end in known_spans(text):
        if start >= at:
            kept.append(text[at:start])
        at = max(at, end)
    return " ".join([*kept, text[at:]])


def random_strings(count: int, seed: int) -> list[str]:
    """Samples of secrets: uniformly random strings of the usual alphabets and lengths."""
    draw = random.Random(seed)
    alphabets = (string.ascii_letters + string.digits, SYMBOLS, string.ascii_lowercase + string.digits, "0123456789abcdef")
    return ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(16, 64))) for _ in range(count)]


def pair_counts(words: list[str]) -> Counter:
    return Counter(pair for word in words for pair in pairwise(plain_case(word)))


def log_ratios(secret: Counter, ordinary: Counter) -> dict[tuple[str, str], float]:
    """Per pair of characters: how much likelier the second follows the first in a random string."""

    def model(counts: Counter) -> dict[tuple[str, str], float]:
        totals = Counter()
        for (first, _), count in counts.items():
            totals[first] += count
        return {
            (a, b): math.log((counts[a, b] + 0.5) / (totals[a] + 0.5 * len(SYMBOLS))) for a in SYMBOLS for b in SYMBOLS
        }

    secret_model, ordinary_model = model(secret), model(ordinary)
    return {pair: secret_model[pair] - ordinary_model[pair] for pair in secret_model}


def train(docs: DataFrame, text: str = "text") -> dict[tuple[str, str], float]:
    """Log ratios from generated secrets and the words of all documents.

    Known secrets in the documents are left out. Only counts of character pairs leave the executors.
    """

    def run(parts):
        counts: Counter = Counter()
        for part in parts:
            for each in part.column(0).to_pylist():
                counts.update(chain.from_iterable(pairwise(plain_case(word)) for word in WORD.findall(without_known(each or ""))))
        pairs = ["".join(pair) for pair in counts]
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.string()), pa.array(counts.values(), pa.int64())], names=["pair", "n"])

    counted = importable(docs.select(text)).mapInArrow(run, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    return log_ratios(pair_counts(random_strings(RANDOM_STRINGS, 1)), Counter({tuple(row.pair): row.n for row in counted}))


def is_random(word: str, ratios: dict[tuple[str, str], float]) -> bool:
    return sum(map(ratios.__getitem__, pairwise(plain_case(word)))) > MARGIN


def all_spans(text: str, ratios: dict[tuple[str, str], float]) -> list[tuple[int, int, int]]:
    """The known spans, and random strings in the text between them."""
    known = known_spans(text)
    more, at = [], 0
    for start, _, end in [*known, (len(text), 3, len(text))]:
        more += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text, at, start) if is_random(m[0], ratios)]
        at = max(at, end)
    return sorted(known + more)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key and `spans` (`kind`, `start`, `end` in characters) by start, then kind.

    Spans of one kind never overlap; those of two kinds may. Null and empty texts have none.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(train(docs, text))

    def work(texts: list[str]) -> list:
        return [[
            [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in all_spans(each, ratios.value)]
            for each in texts
        ]]

    return map_texts(docs, key, text, {"spans": ("array<struct<kind: string, start: int, end: int>>", SPANS)}, work)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by `mask`; overlapping ones by one. All else stays."""
    ratios = docs.sparkSession.sparkContext.broadcast(train(docs, text))

    def masked(each: str) -> str:
        kept, at = [], 0
        for start, _, end in all_spans(each, ratios.value):
            if start >= at:
                kept += [each[at:start], mask]
            at = max(at, end)
        return "".join([*kept, each[at:]])

    return replace_texts(docs, text, lambda texts: [masked(each) for each in texts])
