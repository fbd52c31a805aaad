"""Repeated passages equal those that a count of all strings finds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from creditlab.llm import repeated_passages
from creditlab.llm.repeated_passages import maximal_repeats, without_repeats
from rows import documents, odd_texts, sentence


def texts() -> list[str | None]:
    """Copies, near copies, shared and repeated passages, one text of a single letter, and odd ones."""
    draw = random.Random(7)
    passages = [sentence(draw, n) for n in (20, 40, 55, 70)]
    made = []
    for _ in range(60):
        parts = [sentence(draw, draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            parts += [passage[draw.randint(0, 90) : len(passage) - draw.randint(0, 90)], sentence(draw, draw.randint(0, 9))]
        made.append(draw.choice(["", "é🙂"]).join(parts))
    near = made[5] + " " + sentence(draw, 80)
    return [*odd_texts(), *made, made[3], made[3], near, near.replace("w", "v", 40), "a" * 3_000, "ab" * 150, sentence(draw, 100)]


def by_hand(given: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    contents = [(text or "").encode() for text in given]
    often = Counter(content[i : i + length] for content in contents for i in range(len(content) - length + 1))
    results = []
    for content in contents:
        gone = [False] * len(content)
        for i in range(len(content) - length + 1):
            if often[content[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(content) + 1) if (i > 0 and gone[i - 1]) != (i < len(content) and gone[i])]
        results.append((len(content), list(zip(edges[::2], edges[1::2])), bytes(byte for byte, out in zip(content, gone) if not out)))
    return results


@pytest.mark.parametrize(("length", "largest_group"), [(200, 4_000), (60, 4_000), (200, 0)])
def test_removed_bytes_equal_those_by_hand(spark, monkeypatch, length, largest_group):
    monkeypatch.setattr(repeated_passages, "LARGEST_GROUP", largest_group)
    found = {row.doc_id: row for row in without_repeats(documents(spark, texts()), length).collect()}
    assert len(found) == len(texts())
    for key, wanted in enumerate(by_hand(texts(), length)):
        row = found[key]
        assert (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept)) == wanted, key


def test_maximal_repeats_have_all_occurrences():
    draw = random.Random(8)
    for _ in range(50):
        text = bytes(draw.choices(b"abc", k=60))
        starts = sorted(range(len(text)), key=lambda i: text[i:])
        before = [text[i - 1] if i else -1 for i in starts]
        found = {(size, *sorted(starts[a : b + 1])) for size, a, b in maximal_repeats([text[i:] for i in starts], before, 2)}
        wanted = set()
        for size in range(2, 60):
            for part in {text[i : i + size] for i in range(len(text) - size + 1)}:
                at = [i for i in range(len(text)) if text.startswith(part, i)]
                left, right = {text[i - 1] if i else -1 for i in at}, {text[i + size : i + size + 1] for i in at}
                if len(at) > 1 and len(left) > 1 and len(right) > 1:
                    wanted.add((size, *at))
        assert found == wanted


def test_empty_table(spark):
    assert without_repeats(documents(spark, texts()).where("false")).count() == 0
