"""Byte-level BPE by merge replay: encodes whole texts to ids, and ids back to bytes.

The distinct pre-tokens of many texts are merged together. An inverted index leads from each
mergeable pair to the positions where it stands; merges are applied in rank order, and each one
looks again only at its two neighbours. For ordinary words the index is an array of ranks and positions,
from which each word's next merge is taken at once for all words.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditlab.llm.batches import importable, map_texts
from creditlab.llm.pretokens import split

# Encoded pre-tokens that a worker keeps for later texts, and ranks of pairs; they set the speed only.
CACHE_ENTRIES, PAIR_ENTRIES = 500_000, 300_000

# Ordinary words merged together; more would leave the processor's caches.
BLOCK = 5_000

# Words of more bytes are merged by an index of lists: the arrays are read once for each of a word's merges.
ORDINARY = 100

# The rank of pairs that never merge; ids that end a word and of positions merged away.
NO_PAIR, END, MERGED = 1 << 60, -1, -2
# The same in arrays, where a rank stands above 32 bits for a position.
UNMERGED, LOW = 1 << 30, (1 << 32) - 1

_workers: dict[int, "MergeReplay"] = {}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file: lines of a base64 token and its rank, which is also its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PairRanks(dict):
    """Ranks of id pairs, found on first use; NO_PAIR for pairs that never merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.spelled = ranks, {rank: token for token, rank in ranks.items()}

    def __missing__(self, pair: tuple[int, int]) -> int:
        left, right = pair
        rank = NO_PAIR
        if left >= 0 <= right:
            rank = self.ranks.get(self.spelled[left] + self.spelled[right], NO_PAIR)
        if len(self) < PAIR_ENTRIES:
            self[pair] = rank
        return rank


class PairTable:
    """Ranks of all mergeable pairs of ids, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = {-1: UNMERGED} | {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(splits), np.int64)
        self.ranks = np.array([splits[pair] for pair in self.pairs.tolist()], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; UNMERGED for those that never merge."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], UNMERGED)


def _in_order(owners: list[np.ndarray], ids: list[np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids sorted by the word that each belongs to, and the number of ids of each word."""
    owner = np.concatenate([np.zeros(0, np.int64), *owners])
    return np.concatenate([np.zeros(0, np.int64), *ids])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=words)


class MergeReplay:
    """Encodes pre-tokens by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pairs, self.table = ranks, PairRanks(ranks), PairTable(ranks)
        self.single = [ranks[bytes([i])] for i in range(256)]
        every = np.array(self.single)
        self.bytes = every, self.table.find(np.repeat(every, 256), np.tile(every, 256))
        self.forget()

    def forget(self) -> None:
        """Empty the cache: pre-tokens with a number, by which the arrays hold where their ids start and how many there are."""
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def replay_ordinary(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each has.

        All words merge their lowest-ranked pair at once, until none has one. `index` holds the rank and
        position of every pair, so a word's least entry is its next merge, the leftmost of equal ones.
        """
        single, first_ranks = self.bytes
        content = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids, starts, number = single[content], np.cumsum(sizes) - sizes, np.arange(len(words))
        ranks = np.full(len(ids), UNMERGED)
        ranks[:-1] = first_ranks[content[:-1].astype(np.int64) << 8 | content[1:]]
        ranks[starts + sizes - 1] = UNMERGED
        owners, found = [], []
        while len(number):
            index = ranks << 32 | np.arange(len(ranks))
            least = np.minimum.reduceat(index, starts)
            merging = least < UNMERGED << 32
            at = least & LOW
            if not merging.all():
                kept = np.repeat(merging, sizes)
                owners.append(np.repeat(number, sizes)[~kept])
                found.append(ids[~kept])
                at = (np.cumsum(kept) - 1)[at[merging]]
                ids, ranks, number, sizes = ids[kept], ranks[kept], number[merging], sizes[merging]
            ids[at] = ranks[at]
            rest = np.ones(len(ids), bool)
            rest[at + 1] = False
            ids, ranks = ids[rest], ranks[rest]
            at -= np.arange(len(at))  # each word before has one position less now
            sizes = sizes - 1
            starts = np.cumsum(sizes) - sizes
            ranks[at] = UNMERGED
            inner = at[at + 1 < starts + sizes]
            ranks[inner] = self.table.find(ids[inner], ids[inner + 1])
            inner = at[at > starts]
            ranks[inner - 1] = self.table.find(ids[inner - 1], ids[inner])
        return _in_order(owners, found, len(words))

    def replay(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each word, all words merged together in rank order.

        Within a word the lowest rank always merges first, leftmost first. If a merge creates a pair
        of lower rank, the word's other positions wait until that pair has been merged.
        """
        single, pairs = self.single, self.pairs
        ids: list[int] = []
        ends = []
        for word in words:
            ids += map(single.__getitem__, word)
            ends.append(len(ids))
            ids.append(END)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_at = [*map(pairs.__getitem__, zip(ids, ids[1:])), NO_PAIR]  # of the pair that starts here
        places: defaultdict[int, list[int]] = defaultdict(list)
        for at, rank in enumerate(rank_at):
            if rank != NO_PAIR:
                places[rank].append(at)
        queue = list(places)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            found = places.pop(rank, ())
            if len(found) > 1:
                found.sort()
            waits_until = -1
            for at in found:
                if rank_at[at] != rank:
                    continue  # a neighbour has merged since
                if at < waits_until:
                    if rank not in places:
                        heappush(queue, rank)
                    places[rank].append(at)
                    continue
                gone = after[at]
                follower = after[at] = after[gone]
                before[follower] = at
                ids[at], ids[gone], rank_at[gone] = rank, MERGED, NO_PAIR
                new = rank_at[at] = pairs[rank, ids[follower]]
                if new != NO_PAIR:
                    if new not in places:
                        heappush(queue, new)
                    places[new].append(at)
                    if new < rank:
                        waits_until = ids.index(END, at)
                leader = before[at]
                if leader >= 0 and ids[leader] != END:
                    new = rank_at[leader] = pairs[ids[leader], rank]
                    if new != NO_PAIR:
                        if new not in places:
                            heappush(queue, new)
                        places[new].append(leader)
                        if new < rank:
                            waits_until = ids.index(END, at)
        return [
            tuple([x for x in ids[start:end] if x >= 0])
            for start, end in zip([0, *(end + 1 for end in ends)], ends)
        ]

    def ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in order, and how many each has; those in the vocabulary are one token."""
        words = [piece.encode() for piece in pieces]
        whole = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int64, len(words))
        owners, found = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        rare = np.flatnonzero(whole < 0).tolist()
        ordinary = [i for i in rare if len(words[i]) <= ORDINARY]
        for at in range(0, len(ordinary), BLOCK):
            group = np.array(ordinary[at : at + BLOCK])
            ids, sizes = self.replay_ordinary([words[i] for i in group.tolist()])
            owners.append(np.repeat(group, sizes))
            found.append(ids)
        long = [i for i in rare if len(words[i]) > ORDINARY]
        for i, ids in zip(long, self.replay([words[i] for i in long])):
            owners.append(np.full(len(ids), i))
            found.append(np.array(ids))
        return _in_order(owners, found, len(words))

    def places_of(self, words: list[str]) -> np.ndarray:
        """Where each pre-token's ids stand in the cache; unknown ones are merged first."""
        if len(self.known) > CACHE_ENTRIES:
            self.forget()
        new = [word for word in words if word not in self.known]
        if new:
            ids, sizes = self.ids_of(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
            self.sizes, self.ids = np.r_[self.sizes, sizes], np.r_[self.ids, ids.astype(np.int32)]
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order and how many each has, as encoding each pre-token by itself gives them."""
        pieces = [split(text) for text in texts]
        column = pa.array(list(chain.from_iterable(pieces)), pa.string()).dictionary_encode()
        places = self.places_of(column.dictionary.to_pylist())[column.indices.to_numpy()]
        sizes = self.sizes[places]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum([0, *map(len, pieces)])])


def encode(docs: DataFrame, content: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key and `ids`, its text's tokens by the ranks file's `content`.

    A null or empty text has an empty list. Repeated rows and null keys each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    label = hash(content)

    def work(texts: list[str]) -> list:
        if label not in _workers:
            _workers.clear()
            _workers[label] = MergeReplay(read_ranks(shared.value))
        ids, sizes = _workers[label].encode(texts)
        return [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(ids))]

    return map_texts(docs, key, text, {"ids": ("array<int>", pa.list_(pa.int32()))}, work)


def decode(encoded: DataFrame, content: bytes) -> DataFrame:
    """The given columns and `decoded`, the bytes that `ids` stand for; null ids give null.

    A column named `decoded` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(content)
    kept = [name for name in encoded.columns if name != "decoded"]
    schema = encoded.select(kept).schema.add("decoded", "binary")

    def run(parts):
        spelled = {rank: token for token, rank in read_ranks(shared.value).items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        for part in parts:
            texts = [
                None if ids is None else b"".join(map(tokens.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist()))
                for ids in part.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*kept, "decoded"])

    return importable(encoded.select(kept)).mapInArrow(run, schema)
