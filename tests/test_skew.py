"""Skew-safe join and numbering agree with their plain forms on a table with one hot key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.operators.joins import salted_join
from crashlens.operators.ranking import number_within


def _hot_table(spark):
    # Key 7 holds most rows, including exact copies; other keys are light.
    rows = [(7, i % 13, i % 5) for i in range(3000)] + [(k, k, 1) for k in range(100)] + [(7, 1, 1)] * 40
    return spark.createDataFrame(rows, "k long, a long, b long")


def test_salted_join_equals_plain_join(spark):
    many = _hot_table(spark)
    one = spark.createDataFrame([(k, f"v{k}") for k in range(0, 100, 3)] + [(7, "hot"), (7, "hot2")], "k long, v string")
    counts = many.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    salted = salted_join(many, one, "k", counts, "n", rows_per_task=200)
    plain = many.join(one, "k")
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_salted_join_spreads_the_hot_key(spark):
    many = _hot_table(spark)
    one = spark.createDataFrame([(7, "hot")], "k long, v string")
    counts = many.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    out = salted_join(many, one, "k", counts, "n", rows_per_task=200)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert out.count() == many.where("k = 7").count()


def test_number_within_matches_row_number(spark):
    df = _hot_table(spark)
    ours = number_within(df, "k", ["a", "b"], "n", num_partitions=6)
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("a", "b")))
    assert sorted(ours.collect()) == sorted(ref.collect())


def test_number_within_is_independent_of_input_partitioning(spark):
    df = _hot_table(spark)
    a = number_within(df.repartition(3), "k", ["a", "b"], "n", num_partitions=4)
    b = number_within(df.repartition(11), "k", ["a", "b"], "n", num_partitions=9)
    assert sorted(a.collect()) == sorted(b.collect())


def test_index_copies_keys_every_row_and_keeps_the_multiset(spark):
    from collections import Counter

    from crashlens.operators.ranking import index_copies

    df = _hot_table(spark)
    out = index_copies(df, "copy", rows_per_task=25)
    rows = out.collect()
    assert len(rows) == df.count()
    assert len({tuple(r) for r in rows}) == len(rows)
    assert Counter((r.k, r.a, r.b) for r in rows) == Counter(tuple(r) for r in df.collect())
    for (k, a, b), n in Counter((r.k, r.a, r.b) for r in rows).items():
        assert sorted(r.copy for r in rows if (r.k, r.a, r.b) == (k, a, b)) == list(range(1, n + 1))


def test_details_join_is_the_same_when_bulk_accidents_are_salted(spark, odd):
    from crashlens.plans.study import Study

    plain = Study(spark, odd).details()
    salted = Study(spark, odd, rows_per_task=50).details()
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_numbering_holds_with_many_partitions(spark, small):
    """Every row keeps its place when the shuffle has many small partitions."""
    from crashlens.plans.study import Study

    persons = Study(spark, small).persons
    plain = Window.partitionBy("accident_id").orderBy(*[c for c in persons.columns if c != "accident_id"])
    expected = persons.withColumn("no", F.row_number().over(plain))
    order = [c for c in persons.columns if c != "accident_id"]
    assert sorted(map(str, number_within(persons, "accident_id", order, "no", 64).collect())) == sorted(map(str, expected.collect()))


def test_heavy_vehicles_are_found_without_parsing_codes(spark, small):
    from crashlens.plans.queries import severity_by_light

    plan = severity_by_light(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<accident_id:bigint,vehicle_id:string>" in plan


def test_details_join_holds_when_pairs_are_counted_too_high(spark, odd):
    from crashlens.operators.accidents import accident_details
    from crashlens.plans.study import Study

    s = Study(spark, odd)
    tables = (s.latest, None, s.places, s.persons, s.vehicles)
    high = s.pair_counts.withColumn("person_count", F.col("person_count") * 3)
    assert sorted(accident_details(*tables, 20, high).collect()) == sorted(accident_details(*tables).collect())
