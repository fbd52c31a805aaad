"""Passages found by the FM-index equal those found word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from creditlab.llm import decontamination
from creditlab.llm.decontamination import words_of
from creditlab.llm.fm_index import FMIndex
from rows import documents, odd_texts, sentence


def items() -> list[tuple[int, str | None]]:
    draw = random.Random(4)
    return [*((i, sentence(draw, draw.choice([4, 12, 30]))) for i in range(12)), (50, None), (51, ""), (52, "short, one")]


def texts() -> list[str | None]:
    draw = random.Random(5)
    made = []
    for _ in range(80):
        parts = [sentence(draw, draw.randint(0, 40))]
        for _ in range(draw.randint(0, 3)):
            words = (draw.choice(items())[1] or "").split()
            parts += [" ".join(words[draw.randint(0, 3) :]).upper(), sentence(draw, draw.randint(0, 9))]
        made.append(", ".join(parts))
    return [*odd_texts(), *made]


def by_hand(text: str | None, window: int) -> tuple[int, int, list[int]]:
    words, hit, found = words_of(text or ""), set(), set()
    for item, other in items():
        wanted = words_of(other or "")
        for i in range(max(len(wanted) - window, 0) + 1 if wanted else 0):
            phrase = wanted[i : i + window]
            for j in range(len(words) - len(phrase) + 1):
                if words[j : j + len(phrase)] == phrase:
                    hit |= set(range(j, j + len(phrase)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(6)
    symbols = draw.integers(1, 4, 500)
    phrases = np.array([[a, b, c] for a in range(1, 5) for b in range(1, 5) for c in range(1, 5)])
    number, at = FMIndex(symbols, sample=7).occurrences(phrases)
    wanted = {(i, j) for i, phrase in enumerate(phrases) for j in range(498) if (symbols[j : j + 3] == phrase).all()}
    assert set(zip(number.tolist(), at.tolist())) == wanted and len(number) == len(wanted)


def test_hits_equal_those_by_hand(spark):
    benchmark = spark.createDataFrame(items(), "item_id bigint, text string")
    short = [text for text in texts() if len(text or "") < 10_000]
    for row in decontamination.find_contamination(documents(spark, short), benchmark).collect():
        assert (row.n_words, sum(span.words for span in row.spans), row["items"]) == by_hand(short[row.doc_id], 10)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_any_number_of_blocks_gives_the_same(spark, monkeypatch, block_bytes):
    """Also with items cut into pieces, and phrases of one passage in different blocks."""
    draw = random.Random(9)
    long = [(100 + i, sentence(draw, 45)) for i in range(3)]
    benchmark = spark.createDataFrame([*items(), *long], "item_id bigint, text string")
    given = [*texts()[8:40], *(f"before {text} between {text} after" for _, text in long)]
    docs = documents(spark, given)
    whole = {row.doc_id: row for row in decontamination.find_contamination(docs, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 17)
    assert {row.doc_id: row for row in decontamination.find_contamination(docs, benchmark).collect()} == whole
    cleaned = {row.doc_id: row.text for row in decontamination.remove_contamination(docs, benchmark).collect()}
    assert [cleaned[len(given) - 3 + i] for i in range(3)] == ["before \n between \n after"] * 3


def test_a_long_text_with_very_many_spans():
    text = "aa bb. " * 100_000
    spans = [{"start": 7 * i, "end": 7 * i + 2} for i in range(100_000)]
    assert decontamination._without(text, spans) == "\n bb. " * 100_000


def test_removed_passages_are_gone_and_clean_texts_stay(spark):
    benchmark = spark.createDataFrame(items(), "item_id bigint, text string")
    docs = documents(spark, texts())
    found = {row.doc_id: row.spans for row in decontamination.find_contamination(docs, benchmark).collect()}
    cleaned = decontamination.remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns
    for row in cleaned.collect():
        assert found[row.doc_id] or row.text == texts()[row.doc_id]
    assert not any(row.spans for row in decontamination.find_contamination(cleaned, benchmark).collect())


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(items(), "item_id bigint, text string")
    docs = documents(spark, texts())
    assert decontamination.find_contamination(docs.where("false"), benchmark).count() == 0
    assert all(not row.spans for row in decontamination.find_contamination(docs, benchmark.where("false")).collect())
