"""Near-duplicate documents by SimHash fingerprints, searched exactly.

Fingerprints are indexed by groups of their bits: of r + 1 groups, two fingerprints within r bits of
each other agree fully in at least one, so only fingerprints with a group in common are compared. A
branch with too many members is divided again by groups of its remaining bits. Inside a branch a
vantage point prunes: members are sorted by their Hamming distance to it, and by the triangle
inequality each needs comparing only with those in shells at most r apart. Vantage points over all 64
bits would prune little, as any two unrelated fingerprints are 32 bits apart, give or take 4.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from creditlab.llm.batches import importable, map_texts
from creditlab.llm.components import connected_components
from creditlab.session import new_work_dir, stored

# Members above which a branch is divided again, and how often; a branch still larger is searched as
# it is. Both set the speed only.
BRANCH_MEMBERS = 20_000
MAX_DEPTH = 4

# Shingles whose bits are counted at once.
BLOCK = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text: a bit is 1 if over half of its shingles' XXH64 values have it.

    Words are separated by ASCII white space, A-Z count as a-z. Fewer words than a shingle has
    make one shingle; no words make fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key and `fingerprint`, a signed 64-bit number. Null texts have no words."""

    def work(texts: list[str]) -> list:
        return [[fingerprint(text, shingle) for text in texts]]

    return map_texts(docs, key, text, {"fingerprint": ("bigint", pa.int64())}, work)


def _groups(bits: list[int], count: int) -> list[list[int]]:
    return [bits[len(bits) * i // count : len(bits) * (i + 1) // count] for i in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masks(within: int, count: int) -> list[int]:
    """For each group of the bits outside `within`: that group's bits together with `within`."""
    free = [i for i in range(64) if not within >> i & 1]
    return [within | sum(1 << i for i in group) for group in _groups(free, count) if group]


def _branches(members: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once per tree, with the bits that name its branch."""
    named: list[Column] = [
        F.struct(F.lit(_signed(mask)).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("branch"))
        for mask in masks
    ]
    return members.select("fingerprint", F.inline(F.array(*named)))


def union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair in place; `root` holds every member's least fellow member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def linked(branch: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a branch within `max_bits` of each other, one per member at most.

    `branch` numbers the branches. Members are sorted by their distance to the branch's first one;
    a pair further apart there than `max_bits` cannot be linked.
    """
    first = np.unique(branch, return_index=True, return_inverse=True)
    distance = np.bitwise_count(prints ^ prints[first[1][first[2]]]).astype(np.int64)
    order = np.lexsort((distance, branch))
    branch, prints, distance = branch[order], prints[order], distance[order]
    reach = branch * 128 + distance  # members of other branches are out of reach
    root, at = np.arange(len(prints)), np.arange(len(prints))
    found, held = [], 0
    step = 1
    while True:
        at = at[: np.searchsorted(at, len(prints) - step)]
        at = at[reach[at + step] - reach[at] <= max_bits]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        found.append((near, near + step))
        held += len(near)
        if held > len(prints):
            union(root, *map(np.concatenate, zip(*found)))
            found, held = [], 0
        step += 1
    if found:
        union(root, *map(np.concatenate, zip(*found)))
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def _search(max_bits: int):
    """Searches a partition sorted by branch, many branches at once and never a part of one."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        mask, branch, prints = (np.concatenate([x.column(i).to_numpy() for x in rows]) for i in range(3))
        starts = np.r_[0, (mask[1:] != mask[:-1]) | (branch[1:] != branch[:-1])]
        ends = linked(np.cumsum(starts), prints.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], names=["a", "b"])

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in parts:
            if not part.num_rows:
                continue
            mask, branch = part.column(0).to_numpy(), part.column(1).to_numpy()
            ends = (mask == mask[-1]) & (branch == branch[-1])
            cut = part.num_rows - int(ends.sum())  # the last branch may go on in the next part
            same = held and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) == (mask[0], branch[0])
            if cut or not same:
                if held or cut:
                    yield links([*held, part.slice(0, cut)])
                held = []
            held.append(part.slice(cut))
        if held:
            yield links(held)

    return run


def fingerprint_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect all of the distinct fingerprints within `max_bits` of each other."""
    masks, found = _masks(0, max_bits + 1), None
    for depth in range(MAX_DEPTH):
        branches = _branches(members, masks)
        sizes = branches.groupBy("mask", "branch").agg(F.count("fingerprint").alias("members"))
        large = sizes.where(F.col("members") > BRANCH_MEMBERS).drop("members")
        last = depth == MAX_DEPTH - 1 or large.isEmpty()
        leaves = branches if last else branches.join(large, ["mask", "branch"], "left_anti")
        leaves = leaves.select("mask", "branch", "fingerprint").repartition("mask", "branch")
        links = importable(leaves.sortWithinPartitions("mask", "branch")).mapInArrow(_search(max_bits), "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        if last:
            return found
        members = branches.join(large, ["mask", "branch"], "left_semi").select("fingerprint").distinct()
        masks = [inner for mask in masks for inner in _masks(mask, max_bits + 1)]
    return found


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: its key, its `fingerprint` and `component_id`, the least key it is linked with.

    Fingerprints at most `max_bits` apart are linked, and so are documents over chains of links; each
    document belongs to its own component at least. Equal fingerprints count as one node, so copies
    are never paired with each other. Texts without words share fingerprint 0. Null keys keep their
    row, but give a component no name unless it has no other key.
    """
    folder = new_work_dir(docs.sparkSession, "simhash")
    read = docs.sparkSession.read
    fingerprints(docs, shingle, key, text).write.parquet(f"{folder}/documents")
    marked = read.parquet(f"{folder}/documents")
    marked.groupBy("fingerprint").agg(F.min(key).alias("least")).write.parquet(f"{folder}/distinct")
    distinct = read.parquet(f"{folder}/distinct")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    # Written first, so that Spark can split a component with very many fingerprints when joining.
    names = stored(named.groupBy("root").agg(F.min("least").alias("component_id")), "names")
    return marked.join(named.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )
