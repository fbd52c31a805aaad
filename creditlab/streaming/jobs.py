"""Structured Streaming jobs over landing folders of Parquet files.

Every job writes through `foreachBatch` into one sub-folder per micro-batch id, overwriting that
folder if the batch is replayed after a failure. Together with the checkpointed source offsets
this gives exactly-once output across stops, restarts and lost executors. Readers combine the
batch folders into the current table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlab.functions.columns import normalized_model
from creditlab.operators import outcomes as outcome_ops
from creditlab.operators.classifiers import class1_probability
from creditlab.operators.prepare import CREDIT_SPEC, codes_listed, complete_condition
from creditlab.sources import intake


def landing_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Files landing in `path` as a stream; a micro-batch takes all new files unless their number is limited."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def run_to_completion(stream: DataFrame, output: str, checkpoint: str, mode: str = "append",
                      writer=None) -> None:
    """Process everything that has landed so far, then stop (resumable from `checkpoint`)."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer or _batch_writer(output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """All batch folders of a job's output as one table (with its batch_id column)."""
    return spark.read.parquet(output)


# ------------------------------------------------------------------ decision monitor


def decision_monitor(decisions: DataFrame, late_delay: str | None = None) -> DataFrame:
    """Hourly per-model decision counts, rejections and mean score, event-time windows.

    By default no decision is ever dropped as late: the state holds one small row per model and
    hour, which grows with time, not with the number of decisions. Pass `late_delay` to bound
    the state with a watermark instead, accepting that older decisions are then dropped.
    """
    rows = decisions.withWatermark("decided_at", late_delay) if late_delay else decisions
    return (
        rows.groupBy(normalized_model().alias("model"), F.window("decided_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("prediction") == 0.0, 1)).alias("n_predicted_bad"),
            F.avg("score").alias("mean_score"),
        )
        .select("model", F.col("w.start").alias("window_start"), "n", "n_predicted_bad", "mean_score")
    )


def run_decision_monitor(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
                         late_delay: str | None = None, files_per_batch: int | None = None) -> None:
    run_to_completion(decision_monitor(landing_stream(spark, landing, schema, files_per_batch), late_delay), output, checkpoint,
                      mode="update")


def read_decision_monitor(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly table: for each (model, hour) the row of the latest batch that updated it."""
    rows = read_batches(spark, output)
    latest = rows.groupBy("model", "window_start").agg(
        F.max(F.struct("batch_id", "n", "n_predicted_bad", "mean_score")).alias("r")
    )
    return latest.select("model", "window_start", "r.n", "r.n_predicted_bad", "r.mean_score")


# ------------------------------------------------------------------ deduplicated landing


def deduplicated(applications: DataFrame, horizon: str = "120 days") -> DataFrame:
    """First copy of each application; a re-delivered copy within `horizon` of event time is
    dropped, and the per-key state is evicted after that."""
    return applications.withWatermark("ingested_at", horizon).dropDuplicatesWithinWatermark(["application_id"])


def run_dedupe(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
               horizon: str = "120 days", files_per_batch: int | None = None) -> None:
    run_to_completion(deduplicated(landing_stream(spark, landing, schema, files_per_batch), horizon), output, checkpoint)


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output).drop("batch_id")


# ------------------------------------------------------------------ outcome merge


def run_outcome_merge(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Reduce each micro-batch of reports to the latest per application and store it.

    The stream is stateless: which report is latest is decided by an order-independent max when
    the snapshot is read, so reports may arrive in any order and replays change nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        reduced = batch.groupBy("application_id").agg(F.max(outcome_ops.latest_report_struct()).alias("r")).select(
            "application_id", "r.recorded_at", "r.update_id", "r.creditability", "r.source"
        )
        reduced.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_to_completion(landing_stream(spark, landing, schema, files_per_batch), output, checkpoint, writer=write)


def merged_snapshot(spark: SparkSession, base_snapshot: DataFrame, output: str) -> DataFrame:
    """The snapshot with every stored report batch upserted into it by application_id."""
    reports = read_batches(spark, output).drop("batch_id")
    return outcome_ops.merge_reports(base_snapshot, reports)


def compact_snapshot(spark: SparkSession, base_path: str, output: str, target: str) -> DataFrame:
    """Write the merged snapshot as a new table version at `target` (the next base) and read it.

    Readers keep using the previous version until they switch. An existing `target` is an error.
    """
    merged_snapshot(spark, spark.read.parquet(base_path), output).write.parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ decisions and their outcomes

DAY_MICROS = 86_400_000_000


def decision_outcomes(decisions: DataFrame, reports: DataFrame, days: int = 365, late_delay: str = "1 day") -> DataFrame:
    """Decisions joined to the reports on their application recorded within `days` of 24 hours after them.

    Both streams arrive in time order, give or take `late_delay`; either may run ahead of the other,
    since the slower one sets the watermark. A pair is written as soon as both of its rows are there,
    and a decision without a report once no more can come. State holds the decisions of the last
    `days` and the reports that ran ahead; with many, keep it in RocksDB
    (`spark.sql.streaming.stateStore.providerClass`).
    """
    decided = decisions.select(
        "decision_id", "application_id", normalized_model().alias("model"), "decided_at", "prediction"
    ).withWatermark("decided_at", late_delay)
    reported = reports.select(
        F.col("application_id").alias("reported_id"), "update_id", F.col("creditability").alias("outcome"), "recorded_at"
    ).withWatermark("recorded_at", late_delay)
    # The bound with an interval tells Spark when state can go. Where clocks change, its days may have
    # 23 or 25 hours, so it is a day wider than the exact one.
    belongs = (
        (F.col("application_id") == F.col("reported_id"))
        & (F.col("recorded_at") > F.col("decided_at"))
        & (F.col("recorded_at") <= F.col("decided_at") + F.expr(f"INTERVAL {days + 1} DAYS"))
        & (F.unix_micros("recorded_at") - F.unix_micros("decided_at") <= F.lit(days * DAY_MICROS))
    )
    return decided.join(reported, belongs, "left_outer").drop("reported_id").withColumn(
        "wrong", F.col("outcome") != F.col("prediction")
    )


def run_decision_outcomes(spark: SparkSession, decisions: str, decisions_schema: StructType, reports: str,
                          reports_schema: StructType, output: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    joined = decision_outcomes(
        landing_stream(spark, decisions, decisions_schema, files_per_batch),
        landing_stream(spark, reports, reports_schema, files_per_batch),
    )
    run_to_completion(joined, output, checkpoint)


def read_decision_outcomes(spark: SparkSession, output: str, decisions: DataFrame) -> DataFrame:
    """Every landed decision with its reports so far. Those that still wait for one are not in the
    job's output yet; they are added here without outcome."""
    written = read_batches(spark, output).drop("batch_id")
    waiting = decisions.withColumn("model", normalized_model()).join(written.select("decision_id"), "decision_id", "left_anti")
    return written.unionByName(waiting.select(*(c for c in written.columns if c in waiting.columns)), allowMissingColumns=True)


# ------------------------------------------------------------------ scoring


def usable_stream(applications: DataFrame, codes: dict[str, list[int]]) -> DataFrame:
    spec = CREDIT_SPEC
    rows = applications.withColumn("label", F.col(spec.label))
    return rows.where(complete_condition(["label", *spec.predictors], rows) & codes_listed(codes))


def scored_stream(applications: DataFrame, model: PipelineModel, codes: dict[str, list[int]]) -> DataFrame:
    """Usable arriving applications scored by a fixed, previously saved model, however late they are.

    A re-delivered copy is scored again and gets the same score; `read_scores` keeps one.
    """
    scored = model.transform(usable_stream(applications, codes)).select(
        "application_id", class1_probability().alias("probability")
    )
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def run_scoring(spark: SparkSession, landing: str, schema: StructType, model_path: str,
                codes: dict[str, list[int]], output: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    model = PipelineModel.load(model_path)
    arriving = landing_stream(spark, landing, schema, files_per_batch)
    run_to_completion(scored_stream(arriving, model, codes), output, checkpoint)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """One score per application."""
    return read_batches(spark, output).drop("batch_id").dropDuplicates(["application_id"])


# ------------------------------------------------------------------ CSV upload parsing

HEADERS_SCHEMA = "file_id long, header string, batch_id long"
PENDING_SCHEMA = "file_id long, line_no int, line string"


def run_intake_parse(spark: SparkSession, landing: str, schema: StructType, codes: dict[str, list[int]],
                     output: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Parse uploaded lines as they arrive, even when a record line comes before its header.

    Each micro-batch, in plain DataFrame joins (no per-file grouping, so one enormous file is
    spread over many tasks like any other lines):

    1. store the headers that arrived in this batch (one row per file) under `headers/`;
    2. take this batch's record lines and those that the previous batch left waiting;
    3. store the ones whose header has not arrived yet under `pending/`, the next batch's waiting
       lines, so a line is read again only until its header is there;
    4. parse the others and store valid records and quarantined lines under `parsed/`.

    Every folder is written per batch id and overwritten on replay, so a restart never writes a
    line twice. A header arrives once per file, so a pending line is resolved exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_id", "line_no", "line")
        new_headers = lines.where(F.col("line_no") == 1).select(
            "file_id", intake.clean_line(F.col("line")).alias("header")
        )
        new_headers.write.mode("overwrite").parquet(f"{output}/headers/batch_id={batch_id}")
        headers = spark.read.schema(HEADERS_SCHEMA).parquet(f"{output}/headers").drop("batch_id")

        records = lines.where(F.col("line_no") > 1)
        if batch_id:
            waiting = spark.read.schema(PENDING_SCHEMA).parquet(f"{output}/pending/batch_id={batch_id - 1}")
            records = records.unionByName(waiting)
        records.join(headers.select("file_id"), "file_id", "left_anti").write.mode("overwrite").parquet(
            f"{output}/pending/batch_id={batch_id}"
        )
        matched = intake.with_header_positions(records.join(headers, "file_id"))
        matched = matched.withColumn("clean", intake.clean_line(F.col("line"))).where(
            ~intake.is_blank(F.col("clean")) & (F.col("clean") != F.col("header"))
        )
        intake.parse_records(matched, codes).write.mode("overwrite").parquet(f"{output}/parsed/batch_id={batch_id}")

    stream = landing_stream(spark, landing, schema, files_per_batch).select("file_id", "line_no", "line")
    run_to_completion(stream, output, checkpoint, writer=write)


def read_intake(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    parsed = read_batches(spark, f"{output}/parsed")
    valid = parsed.where(F.col("reason").isNull()).select(*intake.RECORD_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
    return valid, quarantine
