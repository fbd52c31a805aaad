"""Jobs that judge models and predictors before they decide on applicants."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.functions.columns import hash_bucket, SPLIT_SALT, TRAIN_BUCKETS, utc_date
from creditlab.operators import classifiers as clf
from creditlab.operators import pca, roc
from creditlab.operators.dedupe import one_per_key
from creditlab.operators.features import standard_chain
from creditlab.operators.prepare import (
    codes_listed, complete_condition, CREDIT_SPEC, FeatureSpec, prepare_dataset, valid_codes,
)
from creditlab.plans import training
from creditlab.plans.decisions import latest_decisions
from creditlab.plans.preparation import BUCKET_42
from creditlab.session import new_work_dir, stored
from creditlab.sources import tables

MEASURES = list(CREDIT_SPEC.numeric)
CODED_ATTRIBUTES = [c for c in tables.ATTRIBUTE_COLUMNS if c not in MEASURES]
MAX_REASONS = 3


# ---------------------------------------------------------------- backtest


def quarter_number(ts: str) -> Column:
    """Calendar quarters since year 0 of a timestamp in UTC."""
    date = utc_date(ts)
    return (F.year(date) * 4 + F.quarter(date) - 1).cast("int")


def quarterly_history(applications: DataFrame, reports: DataFrame, code_book: DataFrame) -> DataFrame:
    """Usable applications with the quarters in which they were submitted and ingested, their intake
    label and `reports`: the last outcome report of each quarter, oldest first.

    Reports are reduced per application and quarter map-side, so the list is never longer than the
    number of quarters, however often an outcome is reported.
    """
    spec = CREDIT_SPEC
    apps = one_per_key(applications.select(
        spec.key, F.col(spec.label).alias("intake_label"), *spec.predictors,
        quarter_number("submitted_at").alias("submitted"), quarter_number("ingested_at").alias("ingested"),
    ))
    codes = valid_codes(code_book, list(spec.categorical))
    usable = apps.where(complete_condition(spec.predictors, apps) & codes_listed(codes))
    last = reports.groupBy(spec.key, quarter_number("recorded_at").alias("quarter")).agg(
        F.max(F.struct("recorded_at", "update_id", "creditability")).alias("report")
    )
    history = last.groupBy(spec.key).agg(
        F.sort_array(F.collect_list(F.struct("quarter", "report.creditability"))).alias("reports")
    )
    return usable.join(history, spec.key, "left")


def known_label(before: int | None = None) -> Column:
    """The label by the latest report recorded before a quarter (by all reports if None), else intake's."""
    seen = F.col("reports") if before is None else F.filter("reports", lambda r: r["quarter"] < before)
    return F.coalesce(F.try_element_at(seen, F.lit(-1))["creditability"], F.col("intake_label"))


def out_of_time_backtest(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """Accuracy and AUC of the logistic model retrained at the start of every quarter on what was
    known then, over the applications submitted in that quarter."""
    history = stored(quarterly_history(
        tables.applications(spark, folder), tables.outcome_updates(spark, folder), tables.code_book(spark, folder)
    ), "backtest")
    labelled = history.where(known_label().isNotNull())
    quarters = [r["submitted"] for r in collect_bounded(labelled.select("submitted").distinct(), what="quarters")]

    def scored_quarter(quarter: int) -> DataFrame | None:
        train = history.where((F.col("submitted") < quarter) & (F.col("ingested") < quarter)).withColumn(
            "label_d", known_label(before=quarter).cast("double")
        ).where(F.col("label_d").isNotNull())
        counts = {r["label_d"]: r["count"] for r in train.groupBy("label_d").count().collect()}
        if len(counts) < 2:
            return None
        model = standard_chain().then(clf.logistic(training.FIT_REG_PARAM)).build().fit(train)
        test = labelled.where(F.col("submitted") == quarter).withColumn("label", known_label())
        return clf.scored_rows(model, test).select(
            F.lit(f"{quarter // 4:04d}-Q{quarter % 4 + 1}").alias("quarter"),
            F.lit(sum(counts.values())).cast("bigint").alias("n_train"), "label", "probability", "prediction",
        )

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = [part for part in pool.map(scored_quarter, sorted(quarters)) if part is not None]
    if not parts:
        return spark.createDataFrame([], "quarter string, n_train bigint, n_test bigint, accuracy double, auc double")
    scored = stored(reduce(DataFrame.unionByName, parts), "backtest-scores")
    right = scored.groupBy("quarter", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    auc = roc.exact_auc(scored, ["quarter"], score="probability").select("quarter", "auc")
    return right.join(auc, "quarter")


# ---------------------------------------------------------------- challenger


def challenger_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The newly tuned logistic model against each deployed one, on the held-out applications that
    the deployed model has decided: accuracy, AUC and how often only one of the two is right."""
    challenger = training.logistic_regression_workflow(spark, folder).select(
        "application_id", "label", "probability", F.col("prediction").alias("challenger")
    )
    deployed = latest_decisions(tables.decision_log(spark, folder)).where(F.col("score").isNotNull()).select(
        "application_id", "model", "score", F.col("prediction").alias("deployed")
    )
    pairs = stored(deployed.join(challenger, "application_id").select(
        "model", "label", "score", "probability",
        (F.col("deployed") == F.col("label")).alias("deployed_right"),
        (F.col("challenger") == F.col("label")).alias("challenger_right"),
    ), "challenger")
    counts = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("deployed_right").cast("double")).alias("deployed_accuracy"),
        F.avg(F.col("challenger_right").cast("double")).alias("challenger_accuracy"),
        F.count_if(F.col("deployed_right") & ~F.col("challenger_right")).alias("only_deployed_right"),
        F.count_if(F.col("challenger_right") & ~F.col("deployed_right")).alias("only_challenger_right"),
    )
    deployed_auc = roc.exact_auc(pairs, ["model"]).select("model", F.col("auc").alias("deployed_auc"))
    challenger_auc = roc.exact_auc(pairs, ["model"], score="probability").select(
        "model", F.col("auc").alias("challenger_auc")
    )
    return counts.join(deployed_auc, "model").join(challenger_auc, "model").select(
        "model", "n", "deployed_accuracy", "challenger_accuracy", "deployed_auc", "challenger_auc",
        "only_deployed_right", "only_challenger_right",
    )


# ---------------------------------------------------------------- reasons


def predictor_effects(coefficients: list[float], means: list[float], widths: list[int]) -> dict[str, Column]:
    """Per predictor, what it adds to a row's log-odds beyond what it adds to the average train row."""
    effects = {}
    slot = 0
    for name, width in zip(CREDIT_SPEC.categorical, widths):
        own, average = coefficients[slot:slot + width], means[slot:slot + width]
        by_code = F.array(*map(F.lit, own)) if own else F.array().cast("array<double>")
        effects[name] = F.coalesce(F.get(by_code, F.col(name)), F.lit(0.0)) - sum(c * m for c, m in zip(own, average))
        slot += width
    for name, coefficient, mean in zip(CREDIT_SPEC.numeric, coefficients[slot:], means[slot:]):
        effects[name] = (F.col(name) - mean) * coefficient
    return effects


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Pending applications that the tuned logistic model would reject, each with the up to three
    predictors that lowered its log-odds most against the average train row."""
    run = training.run_logistic(spark, folder)
    try:
        means = run.features.split("train").select(Summarizer.mean(F.col("features")).alias("m")).first()["m"]
        effects = predictor_effects(run.model.coefficients.tolist(), means.tolist(), run.features.widths)
        listed = F.array(*[F.struct(e.alias("effect"), F.lit(name).alias("name")) for name, e in effects.items()])
        against = F.sort_array(F.filter(listed, lambda x: x["effect"] < 0))
        pending = run.model.transform(run.features.featurize(training.pending_rows(spark, folder)))
        return stored(pending.withColumn("probability", clf.class1_probability()).where("probability <= 0.5").select(
            "application_id", "probability",
            F.transform(F.slice(against, 1, MAX_REASONS), lambda x: x["name"]).alias("reasons"),
        ), "reasons")
    finally:
        run.features.release()


# ---------------------------------------------------------------- information value


ATTRIBUTE_INFORMATION_VALUE_SQL = f"""
WITH train AS (
  SELECT DISTINCT application_id, creditability AS label, {", ".join(f"{c}::DOUBLE AS {c}" for c in tables.ATTRIBUTE_COLUMNS)}
  FROM loan_applications WHERE creditability IN (0, 1) AND {BUCKET_42} < {TRAIN_BUCKETS}
),
cells AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS attribute, label, {c} AS value FROM train" for c in tables.ATTRIBUTE_COLUMNS)}
),
listed AS (
  SELECT c.attribute, c.label, CASE WHEN c.attribute IN ({", ".join(f"'{m}'" for m in MEASURES)})
         THEN CASE WHEN NOT isnan(c.value) THEN c.value END ELSE b.code END AS value
  FROM cells c LEFT JOIN (SELECT DISTINCT attribute, code FROM code_book) b
    ON c.attribute = b.attribute AND c.value = b.code
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY attribute, value IS NULL ORDER BY value) - 1 AS smaller,
         count(*) OVER (PARTITION BY attribute, value IS NULL) AS m
  FROM listed
),
groups AS (
  SELECT attribute, CASE WHEN value IS NULL THEN -1 WHEN attribute IN ({", ".join(f"'{m}'" for m in MEASURES)})
                    THEN 10 * smaller // m ELSE value END AS grp,
         count(*) FILTER (WHERE label = 1) AS good, count(*) FILTER (WHERE label = 0) AS bad
  FROM ranked GROUP BY ALL
),
shares AS (
  SELECT attribute, grp, good + bad AS n,
         (good + 0.5) / (sum(good) OVER a + 0.5 * count(*) OVER a) AS g,
         (bad + 0.5) / (sum(bad) OVER a + 0.5 * count(*) OVER a) AS b
  FROM groups WINDOW a AS (PARTITION BY attribute)
),
valued AS (
  SELECT attribute, coalesce(sum(n) FILTER (WHERE grp = -1), 0)::BIGINT AS n_missing,
         sum((g - b) * ln(g / b)) AS information_value
  FROM shares GROUP BY attribute
)
SELECT *, row_number() OVER (ORDER BY round(information_value, 12) DESC, attribute)::INTEGER AS position FROM valued
"""


def labelled_train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train applications with a label from intake and all their attributes, each once."""
    apps = one_per_key(tables.applications(spark, folder).select(
        "application_id", "creditability", *tables.ATTRIBUTE_COLUMNS
    ))
    return apps.where(F.col("creditability").isin(0, 1) & (hash_bucket("application_id", SPLIT_SALT) < TRAIN_BUCKETS))


def usable_values(spark: SparkSession, folder: str) -> dict[str, Column]:
    """Each attribute's value as a double: null if missing, NaN or a code that isn't listed."""
    codes = {a: c for a, c in valid_codes(tables.code_book(spark, folder), CODED_ATTRIBUTES).items() if c}
    values = {a: F.when(F.col(a).isin(listed), F.col(a).cast("double")) for a, listed in codes.items()}
    return values | {m: F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")) for m in MEASURES}


def attribute_groups(train: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Groups of each attribute's values with their good (`pos`) and bad (`neg`) rows and shares of all.

    A code is a group of its own, a measure's values form ten groups of nearly equal size, and missing
    or unlisted values are one more group. `from_value` and `to_value` are a group's least and largest
    value, null for the missing one. `g` and `b` are its smoothed shares of good and of bad rows. Only
    counts per distinct value are ordered.
    """
    cells = train.select(F.col("creditability").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), value.alias("value")) for a, value in values.items()
    ])))
    good, bad = F.col("label") == 1, F.col("label") == 0
    counts = stored(cells.groupBy("attribute", "value").agg(
        F.count_if(good).alias("pos"), F.count_if(bad).alias("neg")
    ), "value-counts")
    measured = F.col("attribute").isin(MEASURES) & F.col("value").isNotNull()
    ranked = roc.ranked_counts(counts.where(measured).withColumnRenamed("value", "score"), ["attribute"])
    smaller, present = F.col("pos_below") + F.col("neg_below"), F.col("total_pos") + F.col("total_neg")
    tenths = ranked.select(
        "attribute", F.floor(smaller * 10 / present).cast("double").alias("group"), F.col("score").alias("value"), "pos", "neg"
    )
    groups = counts.where(~measured).withColumn("group", F.col("value")).unionByName(tenths).groupBy("attribute", "group").agg(
        F.min("value").alias("from_value"), F.max("value").alias("to_value"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    whole = Window.partitionBy("attribute")
    smoothed = 0.5 * F.count(F.lit(1)).over(whole)
    return groups.select(
        "attribute", "from_value", "to_value", "pos", "neg",
        ((F.col("pos") + 0.5) / (F.sum("pos").over(whole) + smoothed)).alias("g"),
        ((F.col("neg") + 0.5) / (F.sum("neg").over(whole) + smoothed)).alias("b"),
    )


def attribute_information_value(spark: SparkSession, folder: str) -> DataFrame:
    """All attributes ranked by their information value over labelled train rows."""
    shares = attribute_groups(labelled_train_rows(spark, folder), usable_values(spark, folder))
    missing = F.when(F.col("from_value").isNull(), F.col("pos") + F.col("neg")).otherwise(0)
    valued = shares.groupBy("attribute").agg(
        F.sum(missing).cast("bigint").alias("n_missing"),
        F.sum((F.col("g") - F.col("b")) * F.log(F.col("g") / F.col("b"))).alias("information_value"),
    )
    # One row per attribute: the only window over all rows orders some twenty of them.
    order = Window.orderBy(F.round("information_value", 12).desc(), "attribute")
    return valued.withColumn("position", F.row_number().over(order))


def credit_scorecard(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Points for every group of attribute values, and a base, that add up to an applicant's score.

    A logistic model weighs the evidence of each attribute's group, ln(g / b). Twenty points double the
    odds of good credit. The table is written to `output`, or a fresh folder under the shared one.
    """
    train, values = labelled_train_rows(spark, folder), usable_values(spark, folder)
    groups = collect_bounded(attribute_groups(train, values), 10_000, "attribute groups")
    names = sorted(values)
    columns = []
    for name in names:
        evidence = F.lit(0.0)
        # Groups don't overlap, so a value belongs to the last one that begins at or below it.
        for row in sorted((r for r in groups if r.attribute == name), key=lambda r: (r.from_value is not None, r.from_value)):
            inside = values[name].isNull() if row.from_value is None else values[name] >= row.from_value
            evidence = F.when(inside, math.log(row.g / row.b)).otherwise(evidence)
        columns.append(evidence.alias(name))
    rows = train.select("application_id", F.col("creditability").cast("double").alias("label_d"), array_to_vector(F.array(*columns)).alias("features"))
    rows = clf.stable_layout(rows, "application_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = clf.logistic(training.FIT_REG_PARAM).fit(rows)
    finally:
        rows.unpersist()
    scale, weights = 20 / math.log(2), dict(zip(names, model.coefficients.toArray().tolist()))
    card = [
        (r.attribute, r.from_value, r.to_value, r.pos + r.neg, r.neg / (r.pos + r.neg), scale * weights[r.attribute] * math.log(r.g / r.b))
        for r in groups
    ]
    n, bad = (sum(count(r) for r in groups if r.attribute == names[0]) for count in (lambda r: r.pos + r.neg, lambda r: r.neg))
    card.append(("base", None, None, n, bad / n, scale * float(model.intercept)))
    path = output or new_work_dir(spark, "scorecard")
    spark.createDataFrame(
        card, "attribute string, from_value double, to_value double, n bigint, bad_rate double, points double"
    ).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- feature sets

EVERY_ATTRIBUTE = FeatureSpec(categorical=tuple(CODED_ATTRIBUTES), numeric=tuple(MEASURES))
PRINCIPAL_COMPONENTS = 3


def component_features(rows: DataFrame) -> clf.PreparedFeatures:
    """The rows' coordinates on the leading principal axes of the train rows' standard predictors."""
    axes = pca.fit_axes(rows.where("split = 'train'"), CREDIT_SPEC.predictors, PRINCIPAL_COMPONENTS)
    features = array_to_vector(F.array(*(axes.projection(k) for k in range(PRINCIPAL_COMPONENTS))))
    projected = rows.select(
        CREDIT_SPEC.key, "label", F.col("label").cast("double").alias("label_d"), "split", "inner", features.alias("features")
    )
    return clf.PreparedFeatures(None, clf.stable_layout(projected, CREDIT_SPEC.key).persist(StorageLevel.MEMORY_AND_DISK), CREDIT_SPEC)


FEATURE_SETS = {
    "standard": lambda rows: clf.prepare_features(rows, CREDIT_SPEC),
    "all_attributes": lambda rows: clf.prepare_features(rows, EVERY_ATTRIBUTE),
    "components": component_features,
}


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How well logistic regression predicts from the standard predictors, all attributes, or components.

    All sets share the rows that have every attribute, and their split. Each is tuned on the hold-out,
    refitted on train rows and judged on test rows. Encodings and axes come from train rows.
    """
    rows = stored(prepare_dataset(tables.applications(spark, folder), tables.code_book(spark, folder), EVERY_ATTRIBUTE), "complete")
    candidates = training.logistic_candidates(spark, folder)
    chosen, parts = [], []
    for name, prepare in FEATURE_SETS.items():
        features = prepare(rows)
        try:
            tuned = clf.holdout_search(features, candidates, clf.logistic, clf.class1_probability())
            (best,) = collect_bounded(tuned.table.where("is_best"), 1, "best candidate")
            model = clf.logistic(tuned.value).fit(features.split("train"))
            parts.append(stored(clf.scored_rows(model, features.split("test")).withColumn("feature_set", F.lit(name)), "test-scores"))
        finally:
            features.release()
        chosen.append((name, tuned.value, best.auc))
    scored = reduce(DataFrame.unionByName, parts)
    aucs = roc.exact_auc(scored, ["feature_set"], score="probability").withColumnRenamed("n", "n_test")
    accuracy = scored.groupBy("feature_set").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    found = spark.createDataFrame(chosen, "feature_set string, reg_param double, validation_auc double")
    return found.join(aucs, "feature_set").join(accuracy, "feature_set").select(
        "feature_set", "reg_param", "validation_auc", "n_test", "auc", "accuracy"
    )
