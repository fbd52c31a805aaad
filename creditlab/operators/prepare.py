"""Selecting, cleaning and splitting labelled rows for the classifiers.

A `FeatureSpec` names the key, the label and the categorical and numeric predictors, so the
same steps serve any table. The split is a salted hash of the key: it needs no sort, no shuffle
and no sampling, and it is stable under repartitioning, reruns and re-delivered copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.functions.columns import split_columns
from creditlab.operators.dedupe import one_per_key


@dataclass(frozen=True)
class FeatureSpec:
    key: str = "application_id"
    label: str = "creditability"
    categorical: tuple[str, ...] = (
        "account_balance", "payment_status", "sex_marital", "guarantors", "concurrent_credits",
    )
    numeric: tuple[str, ...] = ("duration_months", "credit_amount", "age_years")

    @property
    def predictors(self) -> list[str]:
        return [*self.categorical, *self.numeric]


CREDIT_SPEC = FeatureSpec()


def select_label_features(df: DataFrame, spec: FeatureSpec = CREDIT_SPEC) -> DataFrame:
    """Key, the label renamed to `label`, and the predictors; all other columns dropped."""
    return df.select(spec.key, F.col(spec.label).alias("label"), *spec.predictors)


def complete_condition(columns: list[str], df: DataFrame) -> Column:
    """All `columns` non-null, floating ones also not NaN (infinity is kept)."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if c in floating:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose selected columns are all present; repeats stay repeated."""
    cols = columns or df.columns
    return df.where(complete_condition(cols, df))


def valid_codes(code_book: DataFrame, attributes: list[str]) -> dict[str, list[int]]:
    """attribute -> valid codes, from the code book (a small fixed dimension table)."""
    rows = collect_bounded(
        code_book.where(F.col("attribute").isin(attributes)).select("attribute", "code").distinct(),
        what="code_book",
    )
    codes: dict[str, list[int]] = {a: [] for a in attributes}
    for r in rows:
        codes[r["attribute"]].append(int(r["code"]))
    return {a: sorted(v) for a, v in codes.items()}


def codes_listed(codes: dict[str, list[int]]) -> Column:
    """Every coded column holds a code listed for it (literal IN lists, evaluated in codegen)."""
    cond = F.lit(True)
    for attribute, listed in codes.items():
        cond = cond & F.col(attribute).isin(listed) if listed else cond & F.lit(False)
    return cond


def usable_rows(applications: DataFrame, code_book: DataFrame, spec: FeatureSpec = CREDIT_SPEC) -> DataFrame:
    """Distinct labelled rows with every predictor present and every code listed in the code book.

    The projection comes first, so only key, label and predictors are shuffled by the dedupe.
    """
    selected = one_per_key(select_label_features(applications, spec), spec.key)
    codes = valid_codes(code_book, list(spec.categorical))
    return selected.where(complete_condition(["label", *spec.predictors], selected) & codes_listed(codes))


def with_split(df: DataFrame, key: str = "application_id") -> DataFrame:
    split, inner = split_columns(key)
    return df.withColumn("split", split).withColumn("inner", inner)


def random_split(df: DataFrame, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """`df` with a `split` of train or test drawn for each row by itself; no column need be a key.

    Equal rows are counted and numbered, and values, number and seed decide, so the same input gives
    the same split in any order and partitioning.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_copy", *df.columns), F.lit(1_000_000)) < int(train_share * 1_000_000)
    return rows.select(*df.columns, F.when(drawn, "train").otherwise("test").alias("split"))


def prepare_dataset(applications: DataFrame, code_book: DataFrame, spec: FeatureSpec = CREDIT_SPEC) -> DataFrame:
    """Usable rows with their split ('train'/'test') and inner split ('fit'/'validation')."""
    return with_split(usable_rows(applications, code_book, spec), spec.key)
