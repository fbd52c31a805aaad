"""Indicator encoding, assembly and the stage-chain builder."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlab.operators.features import CodeIndicatorEncoder, StageChain, indicator_array, standard_chain


def test_width_is_largest_fitted_code(spark):
    fit = spark.createDataFrame([(1,), (2,), (3,), (4,)], "c int")
    model = CodeIndicatorEncoder(inputCols=["c"], outputCols=["v"]).fit(fit)
    assert model.getWidths() == [4]
    apply = spark.createDataFrame([(0,), (1,), (4,), (5,), (None,)], "c int")
    out = model.transform(apply).select("c", F.when(F.col("v").isNotNull(), vector_to_array("v")).alias("v"))
    got = {r["c"]: r["v"] for r in out.collect()}
    assert got[0] == [1.0, 0.0, 0.0, 0.0]
    assert got[1] == [0.0, 1.0, 0.0, 0.0]
    assert got[4] == [0.0, 0.0, 0.0, 0.0]
    assert got[5] == [0.0, 0.0, 0.0, 0.0]
    assert got[None] is None


def test_slots_are_set_without_a_lambda_per_slot(spark):
    """Spark can't compile lambdas, so one called for every slot of every row would make encoding slow."""
    codes = spark.createDataFrame([(-1.0,), (0.0,), (2.0,), (3.0,), (None,)], "c double")
    encoded = codes.select("c", indicator_array(F.col("c"), 3).alias("v"))
    assert {r["c"]: r["v"] for r in encoded.collect()} == {
        -1.0: [0.0] * 3, 0.0: [1.0, 0.0, 0.0], 2.0: [0.0, 0.0, 1.0], 3.0: [0.0] * 3, None: None,
    }
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert "array_repeat" in plan and "lambda" not in plan


def test_encoded_vectors_carry_their_size(spark):
    fit = spark.createDataFrame([(1,), (3,)], "c int")
    out = CodeIndicatorEncoder(inputCols=["c"], outputCols=["v"]).fit(fit).transform(fit)
    assert out.schema["v"].metadata["ml_attr"]["num_attrs"] == 3


def test_standard_chain_saves_and_loads(spark, scratch):
    rows = [(i, 1 + i % 4, i % 5, 1 + i % 4, 1 + i % 3, 1 + i % 3, 12, 1000.0 + i, 30) for i in range(20)]
    df = spark.createDataFrame(
        rows,
        "application_id long, account_balance int, payment_status int, sex_marital int, guarantors int, "
        "concurrent_credits int, duration_months int, credit_amount double, age_years int",
    )
    model = standard_chain().build().fit(df)
    path = os.path.join(scratch, "chain")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(df).select(vector_to_array("features").alias("f")).collect()
    b = loaded.transform(df).select(vector_to_array("features").alias("f")).collect()
    assert a == b
    assert len(a[0]["f"]) == 4 + 4 + 4 + 3 + 3 + 3


def test_chain_is_immutable(spark):
    base = StageChain()
    extended = base.encode(["a"], ["a_v"])
    assert base.stages == [] and len(extended.stages) == 1
    both = extended.assemble(["a_v"], "f")
    assert len(extended.stages) == 1 and len(both.stages) == 2


def test_assembled_row_layout(spark):
    df = spark.createDataFrame([(2, 7.5)], "c int, x double")
    model = StageChain().encode(["c"], ["c_v"]).assemble(["c_v", "x"], "f").build().fit(
        spark.createDataFrame([(1, 0.0), (3, 0.0)], "c int, x double")
    )
    row = model.transform(df).select(vector_to_array("f").alias("f")).first()
    assert row["f"] == [0.0, 0.0, 1.0, 7.5]
    assert model.transform(df).where(F.col("c") == 2).count() == 1
