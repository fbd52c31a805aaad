"""Filters documents by rules whose votes are weighed by their estimated accuracy.

Each rule looks at one measure of a text and votes good, bad or not at all. No label is needed:
expectation-maximisation finds, from how often each combination of votes occurs, how each rule votes on
good and on bad texts. A document is kept if its votes make it likelier good than bad. Everything
is SQL expressions; only the counted combinations, 3 to the power of the rules at most, reach the driver.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x09-\x0D\x20]+"
GOOD, BAD, NONE = 1, -1, 0

# Texts below this many words, or with over this share of words in repeated windows, always fail.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

# Weight of the starting accuracies in documents, and the change at which the estimate is final.
PRIOR_WEIGHT, SETTLED, MAX_ROUNDS = 20.0, 1e-6, 500


def measured(docs: DataFrame, record: Column, text: str) -> DataFrame:
    """Per row: `record`, and as the struct `measures` what the rules look at in the text.

    Null texts have no words. Each step is a column of its own, computed once and used by the next.
    """
    texts = docs.select(record.alias("record"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    words = texts.select("*", F.array_remove(F.split("text", SPACE), "").alias("words"), lines.alias("lines"))

    # A hash for each three words in a row.
    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    windows = words.select("*", F.transform(
        starts, lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    ).alias("windows"))

    # Equal windows are neighbours once sorted; most texts have none and skip this.
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("place"))))
    distinct = F.size(F.array_distinct("windows")) == F.size("windows")
    ordered = windows.select("*", F.when(~distinct, placed).alias("ordered"))
    repeated = F.filter("ordered", lambda x, i: (
        F.coalesce(F.get("ordered", i - 1)["window"] == x["window"], F.lit(False))
        | F.coalesce(F.get("ordered", i + 1)["window"] == x["window"], F.lit(False))
    ))
    places = ordered.select("*", F.sort_array(F.transform(repeated, lambda x: x["place"])).alias("places"))

    # Each repeated window covers its three words, or those up to the next repeated one.
    covered = F.aggregate(
        F.transform("places", lambda place, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1), place + 3) - place)),
        F.lit(0), lambda total, more: total + more,
    )
    found = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.regexp_replace("text", SPACE, "")),
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_windows": F.size("windows"),
        "n_distinct_windows": F.size(F.array_distinct("windows")),
        "n_capitals": F.length(F.regexp_replace("text", r"[^A-Z]+", "")),
        "n_marks": F.length(F.regexp_replace("text", r"[^!\"#$%&()*+/<=>?@\[\\\]^_`{|}~]+", "")),
    }
    return places.select("record", F.struct(*(x.cast("bigint").alias(name) for name, x in found.items())).alias("measures"))


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, BAD)
    return (vote if good is None else vote.when(good, GOOD)).otherwise(NONE)


def votes(m: Column) -> Column:
    """Votes of the rules on a struct of measures, in the order of RULES."""
    words = F.greatest(m["n_words"], F.lit(1))
    share = {name: m[name] / words for name in ("n_symbols", "n_repeat_words", "n_marks", "n_dup_lines")}
    length = m["word_chars"] / words
    capitals = m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1))
    variety = m["n_distinct_windows"] / F.greatest(m["n_windows"], F.lit(1))
    return F.array(
        _vote(share["n_symbols"] > 0.2),
        _vote(capitals > 0.25),
        _vote(share["n_repeat_words"] > 0.4),
        _vote(share["n_dup_lines"] > 0.05),
        _vote((length < 2.5) | (length > 15)),
        _vote((m["n_windows"] > 0) & (variety < 0.75)),
        _vote(share["n_marks"] > 0.3, share["n_marks"] < 0.1),
    )


RULES = ("symbols", "capitals", "repeated words", "repeated lines", "word length", "variety", "marks")


def estimate(counts: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Log odds that a text is good: before any vote, and what each rule's vote adds.

    Starts from rules that rarely call a good text bad, and weighs that start as PRIOR_WEIGHT documents.
    """
    start = {GOOD: {GOOD: 0.5, BAD: 0.01, NONE: 0.49}, BAD: {GOOD: 0.2, BAD: 0.4, NONE: 0.4}}
    rules = len(next(iter(counts), ()))
    share, chance = 0.8, {kind: [dict(start[kind]) for _ in range(rules)] for kind in start}
    total = sum(counts.values())
    for _ in range(MAX_ROUNDS):
        good = {}
        for pattern in counts:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(chance[GOOD][i][vote] / chance[BAD][i][vote]) for i, vote in enumerate(pattern))
            good[pattern] = 1 / (1 + math.exp(-max(-700, min(700, odds))))
        new_share = (sum(counts[p] * good[p] for p in counts) + 0.8 * PRIOR_WEIGHT) / (total + PRIOR_WEIGHT)
        for kind, i in product(start, range(rules)):
            found = {vote: PRIOR_WEIGHT * start[kind][vote] for vote in start[kind]}
            for pattern, count in counts.items():
                found[pattern[i]] += count * (good[pattern] if kind == GOOD else 1 - good[pattern])
            chance[kind][i] = {vote: n / sum(found.values()) for vote, n in found.items()}
        settled, share = abs(new_share - share) < SETTLED, new_share
        if settled:
            break
    weights = [{v: math.log(chance[GOOD][i][v] / chance[BAD][i][v]) for v in (GOOD, BAD, NONE)} for i in range(rules)]
    return math.log(share / (1 - share)), weights


def fit(judged: DataFrame, votes: str) -> tuple[float, list[dict[int, float]]]:
    """The estimate from a column of votes over all rows."""
    counted = judged.groupBy(votes).agg(F.count(F.lit(1)).alias("rows")).collect()
    return estimate({tuple(row[0]): row[1] for row in counted})


def good_chance(votes: Column, fitted: tuple[float, list[dict[int, float]]]) -> Column:
    """The chance that a text is good, given its votes."""
    odds = F.lit(fitted[0])
    for i, weights in enumerate(fitted[1]):
        odds = odds + F.when(votes[i] == GOOD, weights[GOOD]).when(votes[i] == BAD, weights[BAD]).otherwise(weights[NONE])
    return 1 / (1 + F.exp(-odds))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def judge_quality(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, its measures, `base_failed`, `good_chance` and whether it is `kept`.

    The measures are written below `folder` once, as both the estimate and the verdicts need them. Null
    and empty texts have no words and fail; repeated rows and null keys each keep their row.
    """
    found = measured(docs, F.col(key), text)
    found.select(F.col("record").alias(key), "measures", votes(F.col("measures")).alias("votes")).write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    chance = good_chance(F.col("votes"), fit(judged, "votes"))
    failed = base_failed(F.col("measures"))
    return judged.select(
        key, "measures.*", failed.alias("base_failed"), chance.alias("good_chance"), (~failed & (chance > 0.5)).alias("kept")
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns."""
    found = measured(docs, F.struct(*(F.col(f"`{name}`") for name in docs.columns)), text)
    fitted = fit(found.select(votes(F.col("measures")).alias("votes")), "votes")
    kept = ~base_failed(F.col("measures")) & (good_chance(votes(F.col("measures")), fitted) > 0.5)
    # A filter alone would move below the measures and repeat them for each use; a row number holds it here.
    numbered = found.select("*", F.monotonically_increasing_id().alias("row"))
    return numbered.where(kept & (F.col("row") >= 0)).select("record.*")
