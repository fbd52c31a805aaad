"""Quality rules measure texts exactly; the classifier judges texts that it has not seen."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from creditlab.llm import quality_classifier, quality_rules
from rows import documents, odd_texts, sentence

WORD = re.compile("[^\x20\x09-\x0D]+")


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, covered = WORD.findall(text), set()
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)


def made_texts() -> list[str | None]:
    """Ordinary texts, and texts spoiled in four ways; every fifth is spoiled."""
    draw = random.Random(8)
    texts = odd_texts()
    for i in range(400):
        words = sentence(draw, draw.randint(60, 200)).split()
        if i % 5 == 0:
            spoil = (lambda w: w + "###", lambda w: w.upper() + "!!", lambda w: w + " |", lambda w: " ".join([w] * 9))[i // 5 % 4]
            words = list(map(spoil, words))
        texts.append(" ".join(words) + ".\nA line.\nA line.")
    return texts


def test_measures_equal_those_by_hand(spark, tmp_path):
    found = quality_rules.judge_quality(documents(spark, made_texts()), str(tmp_path / "measures"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    texts = made_texts()
    for row in found.collect():
        wanted = by_hand(texts[row.doc_id])
        assert tuple(row[name] for name in names) == wanted
        assert row.base_failed == (wanted[0] < 50 or 2 * wanted[4] > wanted[0])
        assert not (row.base_failed and row.kept)


def test_weighed_votes_drop_spoiled_texts_only(spark):
    docs = documents(spark, made_texts())
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    odd = len(odd_texts())
    wanted = {odd + i for i in range(400) if i % 5}
    found = {row.doc_id for row in kept.select("doc_id").collect()}
    assert {i for i in found if i >= odd} == wanted


def test_estimate_finds_the_accuracy_of_rules():
    """Two thousand texts, a quarter bad; three rules that are right with chances 0.95, 0.9 and 0.8."""
    draw = random.Random(9)
    counts: Counter = Counter()
    for i in range(2_000):
        truth = quality_rules.BAD if i % 4 == 0 else quality_rules.GOOD
        counts[tuple(truth if draw.random() < right else -truth for right in (0.95, 0.9, 0.8))] += 1
    _, weights = quality_rules.estimate(counts)
    assert weights[0][quality_rules.GOOD] > weights[1][quality_rules.GOOD] > weights[2][quality_rules.GOOD] > 0
    assert all(each[quality_rules.BAD] < 0 for each in weights)


def test_classifier_on_held_out_labels(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 1
    scored = quality_classifier.score_quality(docs, labels.where(~held_out))
    found = scored.join(labels.where(held_out), "doc_id").collect()
    assert all(0 <= row.score <= 1 for row in found)
    assert sum((row.score >= 0.5) == (row.quality == 1) for row in found) > 0.95 * len(found)


def test_odd_texts_have_a_score(spark):
    docs = documents(spark, made_texts())
    quality = F.when(F.col("doc_id") % 5 == 3, 0).when(F.col("doc_id") % 7 > 0, 1)  # some labels are null
    scored = quality_classifier.score_quality(docs, docs.select("doc_id", quality.alias("quality")))
    assert scored.where("score between 0 and 1").count() == len(made_texts())


def test_empty_tables(spark):
    docs = documents(spark, made_texts())
    labels = docs.selectExpr("doc_id", "1 as quality")
    assert {row.score for row in quality_classifier.score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert quality_classifier.score_quality(docs.where("false"), labels).count() == 0
