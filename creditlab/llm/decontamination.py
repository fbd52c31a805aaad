"""Finds and removes passages of benchmark items in training documents.

Every batch of documents gets an FM-index of its own, in which all phrases of the benchmark are
searched at once. Words that no phrase has cut the texts into runs; only runs that can hold a phrase
are indexed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from creditlab.llm.batches import chunks, importable
from creditlab.llm.fm_index import FMIndex
from creditlab.session import stored

# Words are runs of letters and digits, and of all that is not ASCII; case of A-Z doesn't count.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# The symbol between runs of words in an index.
BREAK = 1

# Text of benchmark phrases that a worker holds at once, and words of an item that stay together.
BLOCK_BYTES, PIECE_WORDS = 16 << 20, 10_000

# Blocks of phrases searched in one job; each has its own workers.
TOGETHER = 2

SPANS = "array<struct<first: int, stop: int, start: int, end: int>>"


def words_of(text: str) -> list[bytes]:
    return WORD_BYTES.findall(text.encode().lower())


class Phrases:
    """All windows of `window` words of the benchmark items; a shorter item is one window."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: defaultdict[tuple[int, ...], set[int]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + BREAK + 1) for word in words_of(text or "")]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[tuple(words[i : i + window])].update(() if item is None else (item,))
        self.by_length = []
        for length in sorted({len(phrase) for phrase in owners}):
            phrases = [phrase for phrase in owners if len(phrase) == length]
            self.by_length.append((np.array(phrases, np.int64), [owners[phrase] for phrase in phrases]))
        self.shortest = self.by_length[0][0].shape[1] if owners else None

    def find(self, texts: list[str]) -> tuple[list[int], list[list[tuple[int, int]]], list[set[int]]]:
        """Per text: its words, the merged spans of words inside any phrase, and the items found."""
        known, counts, parts = self.numbers, [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            parts.append(np.fromiter(map(known.get, words, repeat(0)), np.int64, len(words)))
            parts.append(np.zeros(1, np.int64))  # no phrase reaches into the next text
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[int]] = [set() for _ in texts]
        stream = np.concatenate(parts)
        edges = np.flatnonzero(np.diff(np.r_[0, stream > 0, 0].astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if self.shortest is not None:
            long = ends - starts >= self.shortest
            starts, ends = starts[long], ends[long]
        if self.shortest is None or not len(starts):
            return counts, spans, items
        # Each run is indexed with the zero behind it, which becomes the break.
        lengths = ends - starts + 1
        places = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        index = FMIndex(np.maximum(stream[places], BREAK))
        first = np.r_[0, np.cumsum(np.array(counts) + 1)]
        hit = np.zeros(len(stream) + 1, np.int64)
        for phrases, owners in self.by_length:
            number, at = index.occurrences(phrases)
            at = places[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + phrases.shape[1], -1)
            inside = np.searchsorted(first, at, "right") - 1
            for text, phrase in np.unique(np.c_[inside, number], axis=0).tolist():
                items[text] |= owners[phrase]
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit) > 0].astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            text = int(np.searchsorted(first, start, "right")) - 1
            spans[text].append((start - int(first[text]), end - int(first[text])))
        return counts, spans, items


def _merged(text: str, spans: list[tuple[int, int]], earlier: list[dict]) -> list[dict]:
    """Spans of words joined with those found before: numbers of the `first` word and of the one after the
    last (`stop`), and their `start` and `end` in characters. They neither overlap nor touch."""
    if not spans:
        return earlier
    words = [match.span() for match in WORD.finditer(text)]
    new = [{"first": a, "stop": b, "start": words[a][0], "end": words[b - 1][1]} for a, b in spans]
    found: list[dict] = []
    for span in sorted([*earlier, *new], key=itemgetter("first")):
        if found and span["first"] <= found[-1]["stop"]:
            if span["stop"] > found[-1]["stop"]:
                found[-1] |= {"stop": span["stop"], "end": span["end"]}
        else:
            found.append(span)
    return found


def _without(text: str, spans: list[dict]) -> str:
    """The text with a line break in place of each span."""
    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(text)]
    return "\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _pieces(benchmark: DataFrame, window: int, item: str, text: str) -> DataFrame:
    """The items' words in pieces of bounded size; each window of words lies in one piece."""
    step = PIECE_WORDS - window + 1
    kind = benchmark.select(item).schema[0].dataType.simpleString()

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            places, pieces = [], []
            for at, each in enumerate(part.column(1)):
                words = words_of(each.as_py() or "")
                for start in range(0, max(len(words) - window, 0) + 1, step) if words else ():
                    places.append(at)
                    pieces.append(b" ".join(words[start : start + PIECE_WORDS]).decode())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(places, pa.int64())), pa.array(pieces, pa.string())], names=["item", "words"])

    return importable(benchmark.select(item, text)).mapInArrow(run, f"item {kind}, words string").distinct()


def _blocks(benchmark: DataFrame, window: int, item: str, text: str) -> Iterator[tuple[Phrases, bool]]:
    """The benchmark's phrases in blocks of about BLOCK_BYTES of text, and whether more follow."""
    pieces = stored(_pieces(benchmark, window, item, text), "phrases")
    total = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    count = max(1, -(-total // BLOCK_BYTES))
    for i in range(count):
        block = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(count)) == i)
        yield Phrases([tuple(row) for row in block.toLocalIterator()], window), i + 1 < count


def _searched(
    docs: DataFrame, columns: list[str], text: str, benchmark: DataFrame, window: int, item: str, item_text: str, cut: bool
) -> DataFrame:
    """Per document: `row` with the given columns, `text`, `n_words`, `spans` and `items`.

    Every block of phrases reads all texts once and adds to what earlier ones found; `cut` then takes the
    spans out of the texts.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row"), F.col(f"`{text}`").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"), F.expr(f"cast(array() as {SPANS})").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )

    def search(phrases: Broadcast, last: bool):
        def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                texts, spans, items = (part.column(i).to_pylist() for i in (1, 3, 4))
                counts: list[int] = []
                for some in chunks(texts):
                    at = len(counts)
                    found = phrases.value.find(some)
                    counts += found[0]
                    for i, (each, new, names) in enumerate(zip(some, *found[1:]), at):
                        spans[i] = _merged(each, new, spans[i])
                        items[i] = sorted(names.union(items[i]))
                if last and cut:
                    texts = [_without(each, found) if found else each for each, found in zip(texts, spans)]
                made = [part.column(0), texts, counts, spans, items]
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x, field.type) for x, field in zip(made, part.schema)], schema=part.schema
                )

        return run

    schema = rows.schema
    for number, (phrases, more) in enumerate(_blocks(benchmark, window, item, item_text), 1):
        rows = importable(rows).mapInArrow(search(docs.sparkSession.sparkContext.broadcast(phrases), not more), schema)
        if more and number % TOGETHER == 0:
            rows = stored(rows, "searched")
    return rows


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per document: its key, `n_words`, `spans` inside benchmark phrases, and the `items` found.

    Spans don't overlap or touch; `start` and `end` count characters, `words` the words inside. Null
    texts and items have no words. Items without a key are found, but not named. A benchmark may have
    any size: its phrases are searched in blocks.
    """
    rows = _searched(docs, [key], text, benchmark, window, item, item_text, cut=False)
    spans = F.transform("spans", lambda x: F.struct(x["start"], x["end"], (x["stop"] - x["first"]).alias("words")))
    return rows.select(F.col("row")[key].alias(key), "n_words", spans.alias("spans"), "items")


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents without the passages that benchmark phrases cover; a line break takes their place.

    All rows and columns stay, and texts without such passages stay as they are.
    """
    others = [name for name in docs.columns if name != text]
    rows = _searched(docs, others, text, benchmark, window, item, item_text, cut=True)
    return rows.select(*(F.col("text" if name == text else f"row.`{name}`").alias(name) for name in docs.columns))
