"""Combinations of attribute values that mark bad rows more strongly than any of their parts.

A pattern can only be frequent among bad rows if all of its parts are, so patterns grow by one item
a pass, and each pass counts only those whose parts all proved frequent. A task turns every batch of
rows into one bit map per item, ands the maps of a pattern and counts the bits. It sends one pair of
counts per pattern, whatever the number of rows, so no shuffle grows with the data.

The patterns themselves reach the driver. Every bad row holds at most 2^a patterns of a attributes,
and each frequent one fills `min_share` of the bad rows: there are never more than 2^a / min_share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Item = tuple[str, int]
Pattern = tuple[int, ...]

PATTERNS_SCHEMA = "pattern string, n bigint, n_bad bigint, bad_rate double, part_rate double"
PATTERNS_AT_ONCE = 512


def longer_patterns(frequent: list[Pattern], items: list[Item]) -> list[Pattern]:
    """Patterns with one more item whose parts are all in `frequent`; no attribute occurs twice."""
    known = set(frequent)
    endings = defaultdict(list)
    for *stem, last in frequent:
        endings[tuple(stem)].append(last)
    return [
        (*stem, a, b)
        for stem, lasts in endings.items()
        for a, b in combinations(sorted(lasts), 2)
        if items[a][0] != items[b][0] and all((*stem[:i], *stem[i + 1:], a, b) in known for i in range(len(stem)))
    ]


def count_patterns(rows: DataFrame, items: list[Item], patterns: list[Pattern], bad: str) -> dict[Pattern, tuple[int, int]]:
    """(rows, bad rows) that hold all items of each pattern; patterns of one length, found ones only."""
    members = np.array(patterns, dtype=np.int32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, n_bad = np.zeros(len(members), np.int64), np.zeros(len(members), np.int64)
        for batch in batches:
            held = np.packbits(np.stack([batch[attribute].to_numpy() == code for attribute, code in items]), axis=1)
            bad_rows = np.packbits(batch[bad].to_numpy(dtype=bool))
            for start in range(0, len(members), PATTERNS_AT_ONCE):
                part = slice(start, start + PATTERNS_AT_ONCE)
                covered = np.bitwise_and.reduce(held[members[part]], axis=1)
                n[part] += np.bitwise_count(covered).sum(axis=1, dtype=np.int64)
                n_bad[part] += np.bitwise_count(covered & bad_rows).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(n)
        yield pd.DataFrame({"place": found, "n": n[found], "n_bad": n_bad[found]})

    counts = rows.mapInPandas(count, "place long, n long, n_bad long").groupBy("place").agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
    )
    return {patterns[r["place"]]: (r["n"], r["n_bad"]) for r in counts.collect()}


def marking_patterns(rows: DataFrame, codes: dict[str, list[int]], bad: str, min_share: float = 0.05,
                     lift: float = 1.1) -> DataFrame:
    """Patterns that cover `min_share` of the bad rows and whose share of bad rows is `lift` times that
    of every part and of all rows.

    `codes` lists the codes of each attribute that are items; nulls and other codes are none. `bad` is
    a boolean column without nulls. `rows` is read once per pattern length, so pass a stored table.
    Without bad rows there are no patterns.
    """
    spark = rows.sparkSession
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("n_bad")).first()
    items = sorted(((a, c) for a, listed in codes.items() for c in listed), key=lambda item: f"{item[0]}={item[1]}")
    found = []
    highest = {(): total["n_bad"] / total["n"]} if total["n_bad"] else {}
    patterns = [(i,) for i in range(len(items))] if highest else []
    while patterns:
        frequent = []
        for pattern, (n, n_bad) in count_patterns(rows, items, patterns, bad).items():
            if n_bad < min_share * total["n_bad"]:
                continue
            frequent.append(pattern)
            rate = n_bad / n
            part_rate = max(highest[pattern[:i] + pattern[i + 1:]] for i in range(len(pattern)))
            highest[pattern] = max(rate, part_rate)
            if rate >= lift * part_rate:
                found.append((" & ".join("{}={}".format(*items[i]) for i in pattern), n, n_bad, rate, part_rate))
        patterns = longer_patterns(frequent, items)
    return spark.createDataFrame(found, PATTERNS_SCHEMA)
