"""Jobs that look for lending rules in the outcomes of past applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.operators import roc
from creditlab.operators.outcomes import current_labels
from creditlab.operators.patterns import marking_patterns
from creditlab.operators.prepare import valid_codes
from creditlab.plans.decisions import labelled_decisions, PAIRS_CTES
from creditlab.session import stored
from creditlab.sources import tables

# What a loan that defaults costs, and a good one that was refused.
DEFAULT_COST, REFUSAL_COST = 5, 1


def default_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of coded attributes that mark bad credit more strongly than any of their parts."""
    codes = {a: c for a, c in valid_codes(tables.code_book(spark, folder), tables.ATTRIBUTE_COLUMNS).items() if c}
    labelled = current_labels(tables.applications(spark, folder), tables.outcome_updates(spark, folder), tuple(codes))
    rows = labelled.where(F.col("label").isin(0, 1)).select((F.col("label") == 0).alias("bad"), *codes)
    return marking_patterns(stored(rows, "default-patterns"), codes, "bad")


APPROVAL_THRESHOLDS_SQL = f"""
WITH {PAIRS_CTES},
s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM pairs WHERE score IS NOT NULL GROUP BY model, score),
c AS (
  SELECT model, score AS threshold, coalesce(sum(pos + neg) OVER below, 0)::BIGINT AS n_refused,
         ({DEFAULT_COST} * sum(neg) OVER (PARTITION BY model ORDER BY score DESC)
          + {REFUSAL_COST} * coalesce(sum(pos) OVER below, 0))::BIGINT AS cost
  FROM s WINDOW below AS (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  UNION ALL
  SELECT model, NULL, sum(pos + neg)::BIGINT, ({REFUSAL_COST} * sum(pos))::BIGINT FROM s GROUP BY model
),
u AS (SELECT model, sum(pos + neg)::BIGINT AS n,
             sum(CASE WHEN score > 0.5 THEN {DEFAULT_COST} * neg ELSE {REFUSAL_COST} * pos END)::BIGINT AS cost_in_use
      FROM s GROUP BY model)
SELECT model, n, threshold, n_refused, cost, cost_in_use
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY cost, threshold NULLS LAST) AS place FROM c) JOIN u USING (model)
WHERE place = 1
"""


def approval_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The score below which each deployed model should refuse, if a default costs five times a lost good loan."""
    return roc.cheapest_threshold(labelled_decisions(spark, folder), ["model"], DEFAULT_COST, REFUSAL_COST)
