"""Removes passages that occur more than once in a corpus, with suffix arrays over its repeated parts.

A passage is a string of `length` bytes that starts at two places at least. Every such string holds
some key: the least hash of its short substrings. Neighbouring strings mostly share their key and form a
stretch; equal strings have equal keys wherever they stand. So only stretches with a common key are
compared. If all stretches of a key are equal, they are repeated as they are. Otherwise one of each kind
goes into an enhanced suffix array of that key. A scan of its common prefixes with a stack finds the
intervals of suffixes that share a prefix; those whose members follow different bytes are the maximal
repeats, with all places where they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from creditlab.llm.batches import importable
from creditlab.session import stored

# Bytes of the substrings that keys are made of.
SHINGLE = 32

# Kinds of stretches that one suffix array takes; the strings of keys with more are compared by digest.
LARGEST_GROUP = 4_000

# Strings hashed at once, and the bits that number them and those before their end.
BLOCK, PLACE = 1 << 18, (1 << 19) - 1

# An odd number whose powers weigh the bytes of a substring, and its inverse modulo 2 ** 64.
WEIGHT = 0x9E3779B97F4A7C15
INVERSE = pow(WEIGHT, -1, 1 << 64)


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** bits powers of `base` modulo 2 ** 64."""
    powers = np.ones(1, np.uint64)
    for _ in range(bits):
        powers = np.r_[powers, powers * np.uint64(pow(base, len(powers), 1 << 64))]
    return powers


def substring_hashes(content: np.ndarray, width: int) -> np.ndarray:
    """A hash of each substring of `width` bytes, by its start."""
    bits = len(content).bit_length()
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum((content.astype(np.uint64) + np.uint64(1)) * _powers(WEIGHT, bits)[: len(content)], out=sums[1:])
    hashes = sums[width:] - sums[:-width]
    hashes *= _powers(INVERSE, bits)[: len(hashes)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def stretches(content: np.ndarray, offsets: np.ndarray, length: int, shingle: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings of `length` bytes with their key at one place, from texts that stand one after another.

    Text i begins at offsets[i]. Per run: the text, the first string's start, the number of strings, the key.
    A key is the least hash of the substrings of `shingle` bytes in a string, and the leftmost of equal ones.
    """
    last = offsets[1:] - length  # the last string of each text
    edges = np.r_[offsets[:-1], np.maximum(last + 1, offsets[:-1])]
    for at in range(0, len(content) - length + 1, BLOCK):
        hashes = substring_hashes(content[at : at + BLOCK + length - 1], shingle)
        # The low bits give way to the place, so that one minimum finds both.
        least = hashes | np.uint64(PLACE)
        least ^= np.arange(PLACE, PLACE - len(hashes), -1).astype(np.uint64)
        wanted, width = length - shingle + 1, 1  # hashes in a string; the least of `width` ones so far
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        new = np.r_[True, least[1:] != least[:-1]]
        new[edges[(edges >= at) & (edges < at + len(new))] - at] = True
        starts = np.flatnonzero(new)
        counts = np.diff(np.r_[starts, len(new)])
        text = np.searchsorted(offsets, starts + at, "right") - 1
        inside = starts + at <= last[text]
        starts, counts, text = starts[inside], counts[inside], text[inside]
        yield text, starts + at, counts, hashes[(least[starts] & np.uint64(PLACE)).astype(np.int64)].view(np.int64)


def identity(text: str) -> list[Column]:
    """What texts are told apart by: `hash` and `size` in bytes. A null text is an empty one."""
    content = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(content).alias("hash"), F.octet_length(content).alias("size")]


PLACES = "hash bigint, size int, start int, strings int, key bigint, kind bigint"


def _stretch_rows(docs: DataFrame, length: int, shingle: int) -> DataFrame:
    """All stretches of all texts, with `kind`, a hash of all bytes of a stretch.

    `docs` has the columns hash, size, start (of the text in a longer one) and content.
    """
    digest = xxhash.xxh3_64_intdigest

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(3)
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            content = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
            offsets -= offsets[0]
            for text, starts, counts, keys in stretches(np.frombuffer(content, np.uint8), offsets, length, shingle):
                ends = (starts + counts + length - 1).tolist()
                kinds = np.fromiter((digest(content[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(starts))
                places = starts - offsets[text] + part.column(2).to_numpy()[text]
                text = pa.array(text)
                columns = part.column(0).take(text), part.column(1).take(text), places.astype(np.int32), counts.astype(np.int32), keys, kinds.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["hash", "size", "start", "strings", "key", "kind"])

    return importable(docs.select("hash", "size", "start", "content")).mapInArrow(run, PLACES)


def _all_stretches(docs: DataFrame, text: str, length: int) -> DataFrame:
    texts = docs.select(*identity(text), F.lit(0).alias("start"), F.col(text).cast("binary").alias("content"))
    return _stretch_rows(texts.where(F.col("size") >= length), length, SHINGLE)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with alike."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(suffixes: list[bytes], before: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of `length` bytes or more: their length, and the first and last suffix that begin with them.

    `suffixes` are sorted; `before` holds the byte before each, or a number of its own if there is none.
    The stack holds open intervals of suffixes: the prefix they share, the first one, and the byte before
    all of them so far, or None if there are several.
    """
    intervals: list[list] = []
    for end in range(len(suffixes)):
        shared = common_prefix(suffixes[end], suffixes[end + 1]) if end + 1 < len(suffixes) else 0
        start, byte = end, before[end]
        while intervals and intervals[-1][0] > shared:
            size, start, known = intervals.pop()
            byte = known if known == byte else None
            if byte is None:
                yield size, start, end
        if intervals and intervals[-1][0] == shared:
            intervals[-1][2] = intervals[-1][2] if intervals[-1][2] == byte else None
        elif shared >= length:
            intervals.append([shared, start, byte])


def repeated_parts(pieces: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each piece: the parts of `length` bytes or more that occur elsewhere in the pieces too.

    Strings with a hash of their own repeat nowhere. If all strings with one hash follow the same byte,
    the repeat begins earlier. Only suffixes that begin with other strings enter the suffix array.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    content = np.frombuffer(b"".join(pieces), np.uint8)
    offsets = np.cumsum([0, *map(len, pieces)])
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    if not strings.any():
        return found
    piece = np.repeat(np.arange(len(pieces)), strings)
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    start = offsets[piece] + at
    before = np.where(at > 0, content[start - 1].astype(np.int64), -1 - piece)
    hashes = substring_hashes(content, length)[start]
    order = np.argsort(hashes)
    first = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    low, high = np.minimum.reduceat(before[order], first), np.maximum.reduceat(before[order], first)
    begins = order[np.repeat(low < high, np.diff(np.r_[first, len(order)]))].tolist()
    suffixes = {i: pieces[piece[i]][at[i] :] for i in begins}
    begins.sort(key=suffixes.__getitem__)
    reach = np.zeros(len(begins), np.int64)
    for size, a, b in maximal_repeats([suffixes[i] for i in begins], before[begins].tolist(), length):
        np.maximum(reach[a : b + 1], size, out=reach[a : b + 1])
    for i, size in zip(begins, reach.tolist()):
        if size:
            found[piece[i]].append((int(at[i]), int(at[i]) + size))
    return [merged(parts) for parts in found]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that neither overlap nor touch, in order."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def _contents(docs: DataFrame, kinds: DataFrame, text: str, length: int) -> DataFrame:
    """The stretches of `kinds` with their bytes."""
    wanted = kinds.groupBy("hash", "size").agg(F.collect_list(F.struct("start", "strings", "key", "kind", "large")).alias("wanted"))
    texts = docs.select(*identity(text), F.col(text).cast("binary").alias("content")).join(wanted, ["hash", "size"])
    each = texts.select("hash", "size", "content", F.explode("wanted").alias("x")).select("hash", "size", "x.*", F.expr(
        f"substring(content, x.start + 1, x.strings + {length - 1})").alias("content"))
    return each.dropDuplicates(["key", "kind"])  # copies of a text have the same stretches


SPANS = "hash bigint, size int, start int, end int"


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of the stretches that partly repeat in others with their key, by suffix arrays over many keys each."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_parts([row[-1] for row in rows], length)
        columns = zip(*((name, size, start + a, start + b) for (_, name, size, start, _), each in zip(rows, found) for a, b in each))
        types = pa.int64(), pa.int32(), pa.int32(), pa.int32()
        arrays = [pa.array(x, kind) for x, kind in zip(list(columns) or [[]] * 4, types)]
        return pa.RecordBatch.from_arrays(arrays, names=["hash", "size", "start", "end"])

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        held: list[tuple] = []
        for _, group in groupby(rows, itemgetter(0)):
            held += group
            if len(held) >= LARGEST_GROUP:
                yield spans(held)
                held = []
        if held:
            yield spans(held)

    grouped = pieces.select("key", "hash", "size", "start", "content").repartition("key").sortWithinPartitions("key")
    return importable(grouped).mapInArrow(run, SPANS)


def _digested(pieces: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many stretches: strings repeat if their hashes do, wherever those are counted."""
    strings = _stretch_rows(pieces, length, length)
    often = strings.groupBy("kind").agg(F.count("start").alias("places")).where("places > 1").select("kind")
    return strings.join(often, "kind").select("hash", "size", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Per text with repeated passages: its `hash` and `size`, and unordered `spans` (`start`, `end`) of bytes."""
    found = _all_stretches(docs, text, length)
    often = found.groupBy("key").agg(F.count("kind").alias("places"), F.min("kind").alias("low"), F.max("kind").alias("high"))
    often = stored(often.where("places > 1").select("key", F.expr("low = high").alias("alike")), "keys")
    repeated = stored(found.join(often, "key"), "stretches")
    mixed = repeated.where("not alike").groupBy("key", "kind").agg(
        F.count("start").alias("places"), *(F.first(name).alias(name) for name in ("hash", "size", "start", "strings"))
    )
    kinds = stored(mixed, "kinds")
    large = kinds.groupBy("key").agg((F.count("kind") > LARGEST_GROUP).alias("large"))
    pieces = stored(_contents(docs, kinds.join(large, "key"), text, length), "pieces")
    again = stored(kinds.where("places > 1").select("key", "kind"), "again")
    whole = repeated.where("alike").unionByName(repeated.where("not alike").join(again, ["key", "kind"], "left_semi"))
    whole = whole.select("hash", "size", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    spans = whole.unionByName(_compared(pieces.where("not large"), length)).unionByName(_digested(pieces.where("large"), length))
    return spans.groupBy("hash", "size").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, `n_bytes`, `spans` of bytes that repeated passages cover, and `kept`, the bytes left.

    A passage is any `length` bytes of a text that also start elsewhere, in the same text or another. All
    its occurrences go, also the first; passages are judged on the texts as given. Spans don't overlap or
    touch. `kept` may split characters. Null texts count as empty; repeated rows are copies of each other.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    spans = repeated_spans(docs, length, text)
    both = docs.select(F.col(key).alias("id"), *identity(text), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content"))
    both = both.join(spans, ["hash", "size"], "left").select("id", "content", "spans")
    pair = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            contents, found = part.column(1).to_pylist(), part.column(2).to_pylist()
            gone = [merged((span["start"], span["end"]) for span in each or ()) for each in found]
            kept = [
                b"".join(content[a:b] for (_, a), (b, _) in pairwise([(0, 0), *spans, (len(content), 0)]))
                for content, spans in zip(contents, gone)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, contents), pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for spans in gone], pair), pa.array(kept, pa.binary())],
                names=[key, "n_bytes", "spans", "kept"],
            )

    return importable(both).mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary")
