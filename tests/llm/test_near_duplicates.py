"""SimHash groups equal those that comparing all pairs gives."""

from __future__ import annotations

import random

import pytest
import xxhash

from creditlab.llm import simhash
from creditlab.llm.components import connected_components
from rows import documents, odd_texts, sentence


def near_copies() -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = odd_texts()
    for _ in range(60):
        words = sentence(draw, draw.choice([3, 4, 5, 80, 300])).split()
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 1, 6])):
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def least_fellow(prints: list[int], max_bits: int) -> list[int]:
    """Components by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return group


def test_fingerprint_counts_bits_over_half():
    words = "The cat sat on the mat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    wanted = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint("The  cat\nsat on THE mat", 4) % (1 << 64) == wanted
    assert simhash.fingerprint("", 4) == 0


@pytest.mark.parametrize("members", [20_000, 10])
def test_groups_equal_all_pairs(spark, monkeypatch, members):
    """With room for few members, branches are divided again; the groups stay the same."""
    monkeypatch.setattr(simhash, "BRANCH_MEMBERS", members)
    texts = near_copies()
    wanted = least_fellow([simhash.fingerprint(text or "", 4) % (1 << 64) for text in texts], 4)
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == wanted


def test_long_chain_and_large_star_become_one_component(spark):
    pairs = [(i, i + 1) for i in range(200)] + [(1_000, i) for i in range(1_001, 1_400)] + [(5, None), (7_000, 7_000)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1_000 for i in range(1_000, 1_400)}


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["x"]).where("false")).count() == 0
