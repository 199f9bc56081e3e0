"""Structured Streaming versions of the ingest, the monthly count and the delivery merge.

Every stream keeps its progress in a checkpoint folder, so stopping and
restarting it (or losing an executor) neither drops nor repeats input:

* ``start_persons_stream`` cleans arriving road-user rows and writes valid
  and rejected rows through the file sink, whose commit log makes each
  micro-batch's output visible exactly once.
* ``start_monthly_accidents_stream`` counts distinct accidents per accident
  month, ignoring records received more than a year after the accident. The
  result table is small (one row per month) and is rewritten whole by each
  micro-batch, which makes replays idempotent.
* ``start_delivery_stream`` cleans arriving delivery lines once, in any order,
  and logs each micro-batch when it is complete, so a replayed batch is skipped.
  ``merged_tables`` then decides which delivery of an accident prevails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.ingest import CHARACTERISTICS, PERSONS, clean, valid_rows
from crashlens.plans.deliveries import apply_lines, write_merged
from crashlens.session import work_dir
from crashlens.sources.tables import table_path

VALID = "valid"
REJECTED = "rejected"
DAY_SECONDS = 86_400


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """A file stream over a Parquet table that is either a folder or a single file.

    New files dropped into the folder (or next to the file, under the same
    name pattern) are picked up by later micro-batches.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = batch.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


# ---------------------------------------------------------------- persons


def start_persons_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Clean arriving road-user rows into ``output``, partitioned by outcome."""
    cleaned = clean(_source(spark, source, max_files), PERSONS)
    tagged = cleaned.withColumn(
        "outcome", F.when(F.size("bad_columns") == 0, F.lit(VALID)).otherwise(F.lit(REJECTED))
    )
    writer = (
        tagged.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def read_stream_persons(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned persons table written by the stream (through the sink's commit log)."""
    return spark.read.parquet(output).where(F.col("outcome") == VALID).select(*PERSONS.output_columns)


def read_stream_person_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected road-user rows written by the stream, with their offending columns."""
    return spark.read.parquet(output).where(F.col("outcome") == REJECTED).select(
        F.lit(PERSONS.table).alias("source"), "accident_id", "bad_columns", "received_at"
    )


# ---------------------------------------------------------------- accidents per month


def counting_records(characteristics: DataFrame, max_delay_days: int = 365) -> DataFrame:
    """Valid characteristics rows received at most ``max_delay_days`` after 00:00 UTC of the accident date."""
    day = F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(day)
    return characteristics.where(day.isNotNull() & (delay <= F.lit(max_delay_days * DAY_SECONDS * 1_000_000)))


def monthly_distinct_accidents(records: DataFrame) -> DataFrame:
    """Distinct accidents per (year, month): streaming de-duplication, then a count."""
    return (
        records.select("year", "month", "accident_id")
        .dropDuplicates(["year", "month", "accident_id"])
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _overwrite(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write


def start_monthly_accidents_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running distinct-accident count per accident month, rewritten to ``output`` each batch."""
    raw = _source(spark, source, max_files)
    counts = monthly_distinct_accidents(counting_records(valid_rows(clean(raw, CHARACTERISTICS), CHARACTERISTICS)))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite(output))
    )
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------- deliveries


def start_delivery_stream(
    spark: SparkSession, source: str, state_dir: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Apply delivery lines as they arrive, in any order, each micro-batch once.

    A batch costs what its own lines cost. ``crashlens.plans.deliveries.merged_tables`` gives the tables at any time.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_lines(batch, state_dir, f"batch-{batch_id}")

    writer = _source(spark, source, max_files).writeStream.option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    ).foreachBatch(on_batch)
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------- whole runs over a dataset folder


def stream_ingest_persons(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Run the persons stream over the dataset's road-user rows until done; return the cleaned persons."""
    folder = work or work_dir(spark, "stream-persons")
    q = start_persons_stream(spark, table_path(base_dir, "road_users"), f"{folder}/out", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_stream_persons(spark, f"{folder}/out")


def stream_accidents_by_month(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Run the monthly distinct-accident stream over the dataset's crash rows; return the counts."""
    folder = work or work_dir(spark, "stream-months")
    q = start_monthly_accidents_stream(spark, table_path(base_dir, "crashes"), f"{folder}/out", f"{folder}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def stream_delivery_ingest(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Run the delivery stream over the dataset's lines, write the merged tables and return their counts per accident."""
    folder = work or work_dir(spark, "stream-deliveries")
    start_delivery_stream(spark, table_path(base_dir, "delivery_lines"), folder).awaitTermination()
    return write_merged(spark, base_dir, folder, work_dir(spark, "merged"))
