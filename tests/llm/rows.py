"""Small tables for the tests: ordinary rows and odd ones."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that operators give their own columns; extra input columns may have them too.
CLASHING = ("n_tokens", "ids", "spans", "items", "fingerprint", "measures", "record", "score", "row", "shard", "place", "text2")


def sentence(draw: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{chr(97 + draw.randrange(26))}{draw.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, first: int = 0):
    """A documents table of the texts, with an extra column for each clashing name."""
    rows = [(first + i, text, "en", "made", len(text or "")) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name in CLASHING:
        table = table.selectExpr("*", f"'other' as {name}")
    return table


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, a very long one, marks only, and repeated rows."""
    draw = random.Random(1)
    return [None, "", " \t\n", sentence(draw, 30_000), "###", "é漢字🙂 a", "same text twice", "same text twice"]
