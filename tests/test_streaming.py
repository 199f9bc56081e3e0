"""Streams over arriving files equal the batch jobs, across a stop and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import deliveries as D
from crashlens.plans.study import Study
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs as J


def _drop_files(df, folder: str, parts: int, column: str) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders, to be fed to a stream one by one."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where(F.pmod(F.xxhash64(column), F.lit(parts)) == i).write.parquet(path)
        paths.append(path)
    return paths


def _copy_into(spark, src: str, dst: str) -> None:
    spark.read.parquet(src).write.mode("append").parquet(dst)


def test_persons_stream_survives_restart(spark, small, scratch):
    raw = read_table(spark, small, "road_users")
    parts = _drop_files(raw, f"{scratch}/parts", 3, "vehicle_id")
    inbox = f"{scratch}/inbox"
    _copy_into(spark, parts[0], inbox)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    J.start_persons_stream(spark, inbox, out, ckpt, max_files=1).awaitTermination()
    for p in parts[1:]:
        _copy_into(spark, p, inbox)
    J.start_persons_stream(spark, inbox, out, ckpt, max_files=1).awaitTermination()
    # A restart with no new input must not repeat anything.
    J.start_persons_stream(spark, inbox, out, ckpt).awaitTermination()
    got = sorted(J.read_stream_persons(spark, out).collect())
    assert got == sorted(Study(spark, small).persons.collect())
    rejected = J.read_stream_person_quarantine(spark, out).count()
    assert len(got) + rejected == raw.count()


def test_monthly_stream_counts_each_accident_once(spark, small, scratch):
    raw = read_table(spark, small, "crashes")
    parts = _drop_files(raw, f"{scratch}/parts", 2, "received_at")
    inbox = f"{scratch}/inbox"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for p in parts:
        _copy_into(spark, p, inbox)
        J.start_monthly_accidents_stream(spark, inbox, out, ckpt).awaitTermination()
    got = sorted(spark.read.parquet(out).collect())
    batch = J.monthly_distinct_accidents(J.counting_records(Study(spark, small).characteristics))
    assert got == sorted(batch.collect())


def test_delivery_stream_takes_mixed_files_and_restarts(spark, small, scratch):
    parts = _drop_files(read_table(spark, small, "delivery_lines"), f"{scratch}/parts", 2, "line_id")
    inbox, state = f"{scratch}/inbox", f"{scratch}/state"
    for p in parts:
        _copy_into(spark, p, inbox)
        J.start_delivery_stream(spark, inbox, state, max_files=1).awaitTermination()
    got = D.write_merged(spark, small, state, f"{scratch}/merged")
    assert sorted(got.collect()) == sorted(D.upsert_delivery(spark, small).collect())
