"""Questions that need more than one grouping: does equipment protect, who collides with whom, where accidents
accumulate, how published figures changed, and which attributes raise the odds of a severe injury.

Each operator first counts per accident, vehicle or place, combined before the shuffle, and
relates those counts; no rows are paired with each other within an accident.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.cleaning import strip_edges
from crashlens.operators.accidents import latest_crash_versions
from crashlens.operators.reports import EQUIPMENT_SLOTS, severity_by_value

KILLED, HOSPITALISED, PEDESTRIAN = 4, 3, 3
MICROS_PER_DAY = 86_400_000_000


def _total(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def equipment_effect(persons: DataFrame) -> DataFrame:
    """Risk of equipped against unequipped occupants of the same vehicle (Mantel-Haenszel), for three degrees of harm.

    Only vehicles with both kinds of occupant tell anything, as they went through the same crash.
    """
    slots = [F.col(c) for c in EQUIPMENT_SLOTS]
    kinds = {"e": F.greatest(*slots) > 0, "u": (F.greatest(*slots) == 0) & (F.least(*slots) == 0)}
    known = persons.where(F.col("user_type").isin(1, 2) & F.col("severity").between(1, 4))
    counts = [F.count_if(is_kind & (F.col("severity") >= s)).alias(f"{k}{s}") for k, is_kind in kinds.items() for s in range(1, 5)]
    vehicles = known.groupBy("accident_id", "vehicle_id").agg(*counts).where("e1 > 0 and u1 > 0")
    n, rows = F.col("e1") + F.col("u1"), []
    for s in (2, 3, 4):
        risk = F.try_divide(F.sum(F.col(f"e{s}") * F.col("u1") / n), F.sum(F.col(f"u{s}") * F.col("e1") / n))
        harmed = (_total(f"e{s}").alias("equipped_harmed"), _total(f"u{s}").alias("unequipped_harmed"))
        counted = (F.count(F.lit(1)).alias("vehicles"), _total("e1").alias("equipped"), _total("u1").alias("unequipped"))
        rows.append(F.struct(F.lit(s).alias("min_severity"), *counted, *harmed, risk.alias("risk_ratio")))
    return vehicles.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def injuries_by_opponent(persons: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Occupants, killed and hospitalised by the type of their vehicle and of the others in the accident.

    A vehicle faces a type if more vehicles of the accident have it than itself. So counts of types per
    accident suffice, however many vehicles collided.
    """
    types = vehicles.groupBy("accident_id", "vehicle_id").agg(F.sort_array(F.collect_set("vehicle_type")).alias("types"))
    hurt = [F.count(F.lit(1)).alias("persons"), *[F.count_if(F.col("severity") == s).alias(n) for n, s in (("killed", KILLED), ("hospitalised", HOSPITALISED))]]
    sums = [F.sum(c).alias(c) for c in ("persons", "killed", "hospitalised")]
    occupants = persons.where(F.col("user_type") != PEDESTRIAN).groupBy("accident_id", "vehicle_id").agg(*hurt)
    own = occupants.join(types, ["accident_id", "vehicle_id"]).groupBy("accident_id", "types").agg(*sums)
    by_type = types.select("accident_id", F.explode("types").alias("type")).groupBy("accident_id", "type").agg(F.count(F.lit(1)).alias("n"))
    present = by_type.groupBy("accident_id").agg(F.collect_list(F.struct("type", "n")).alias("present"))
    others = F.filter("present", lambda p: p["n"] > F.array_contains("types", p["type"]).cast("int"))
    opponents = F.transform(others, lambda p: p["type"])
    faced = own.join(present, "accident_id").select("types", opponents.alias("opponents"), "persons", "killed", "hospitalised")
    pairs = faced.select(F.explode("types").alias("vehicle_type"), "opponents", "persons", "killed", "hospitalised")
    pairs = pairs.select("vehicle_type", F.explode_outer("opponents").alias("opponent_type"), "persons", "killed", "hospitalised")
    return pairs.groupBy("vehicle_type", "opponent_type").agg(*sums)


def utc_year(moment: Column) -> Column:
    """The calendar year in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int")
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), day))


def figures_as_of(crashes: DataFrame, characteristics: DataFrame, persons: DataFrame) -> DataFrame:
    """Accidents, persons and killed by accident year, as known at the end of each year in which records came in.

    ``crashes``: raw records, valid or not; the others are valid rows with ``received_at``. A version of an accident
    holds from its year of arrival to the year before the next. Persons count from their
    own arrival on. Both are summed by these spans of years, which are few, before they are spread over years.
    """
    states = crashes.select(utc_year(F.col("received_at")).alias("as_of_year")).distinct()
    arrived = characteristics.withColumn("since", utc_year(F.col("received_at")))
    rest = [c for c in characteristics.columns if c not in ("accident_id", "received_at")]
    last = F.max(F.struct("received_at", *rest))["year"].alias("year")
    following = F.lead("since").over(Window.partitionBy("accident_id").orderBy("since"))
    versions = arrived.groupBy("accident_id", "since").agg(last).withColumn("until", F.coalesce(following - 1, F.lit(9999)))
    came = persons.groupBy("accident_id", utc_year(F.col("received_at")).alias("came")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("severity") == KILLED).alias("killed")
    )
    accidents = versions.select("year", "since", "until", F.lit(1).alias("accidents"), F.lit(0).alias("persons"), F.lit(0).alias("killed"))
    involved = versions.join(came, "accident_id").where("came <= until")
    involved = involved.select("year", F.greatest("since", "came").alias("since"), "until", F.lit(0).alias("accidents"), "persons", "killed")
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("accidents", "persons", "killed")]
    spans = accidents.unionByName(involved).groupBy("year", "since", "until").agg(*sums)
    # The years themselves join the spans, which tells every span the last one.
    none = [F.lit(0).cast("bigint").alias(c) for c in ("accidents", "persons", "killed")]
    years = states.select(F.lit(None).cast("int").alias("year"), F.col("as_of_year").alias("since"), F.col("as_of_year").alias("until"), *none)
    last = F.least("until", F.max("since").over(Window.partitionBy()))
    held = spans.unionByName(years).withColumn("last", last).where("year is not null")
    held = held.withColumn("as_of_year", F.explode(F.sequence("since", "last"))).join(states, "as_of_year")
    return held.groupBy("as_of_year", "year").agg(*sums)


def accident_stretches(characteristics: DataFrame, places: DataFrame, persons: DataFrame, gap: int = 500) -> DataFrame:
    """Stretches of road whose neighbouring accidents lie at most ``gap`` metres apart, with accidents and killed.

    ``characteristics`` also has ``commune_code`` and ``places`` also ``road_number``, both as filed. Stretches
    are cut from the distinct positions on a road, whose number its length limits.
    """
    plain = lambda c: F.translate(strip_edges(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    towns = characteristics.groupBy("accident_id").agg(F.max(F.struct("received_at", "commune_code"))["commune_code"].alias("town"))
    department = towns.select("accident_id", F.substring(plain(F.col("town")), 1, 2).alias("department")).where("department <> ''")
    position = (1000 * F.col("upstream_marker").cast("bigint") + F.col("upstream_distance")).alias("at")
    located = places.where("upstream_marker <> 0 or upstream_distance <> 0").select("accident_id", "road_category", plain(F.col("road_number")).alias("road_number"), position)
    road = ["department", "road_category", "road_number"]
    points = located.where("road_number <> ''").join(department, "accident_id").select(*road, "at", "accident_id").distinct()

    along = Window.partitionBy(*road).orderBy("at")
    spots = points.select(*road, "at").distinct().withColumn("before", F.lag("at").over(along))
    begins = F.when(F.col("before").isNull() | (F.col("at") - F.col("before") > gap), F.col("at"))
    spots = spots.select(*road, "at", F.last(begins, ignorenulls=True).over(along).alias("start_m"))
    killed = persons.where(F.col("severity") == KILLED).groupBy("accident_id").agg(F.count(F.lit(1)).alias("killed"))
    hit = points.join(spots, [*road, "at"]).groupBy(*road, "start_m", "accident_id").agg(F.max("at").alias("at"))
    return hit.join(killed, "accident_id", "left").groupBy(*road, "start_m").agg(
        F.max("at").alias("end_m"), F.count(F.lit(1)).alias("accidents"), _total("killed").alias("killed")
    )


def _curvature(levels: list[np.ndarray], weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per line of the equations of one Newton step, this task's sums; the last line holds the gradient, the loss and the rows.

    Rows hold ``label`` and a value per column; ``weights`` has one per level of every column, then the intercept.
    """
    begin = np.cumsum([0, *map(len, levels)])
    size = int(begin[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size + 2))
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            place = [np.searchsorted(known, batch.column(i + 1).to_numpy(zero_copy_only=False)) for i, known in enumerate(levels)]
            score = weights[-1] + sum(weights[b + p] for b, p in zip(begin, place))
            chance = 1 / (1 + np.exp(-score))
            spread, error = chance * (1 - chance), chance - label
            for i, p in enumerate(place):
                a, n = begin[i], len(levels[i])
                sums[a : a + n, size - 1] += np.bincount(p, spread, n)
                sums[size, a : a + n] += np.bincount(p, error, n)
                for j in range(i, len(place)):
                    b, m = begin[j], len(levels[j])
                    sums[a : a + n, b : b + m] += np.bincount(p * m + place[j], spread, n * m).reshape(n, m)
            sums[size - 1, size - 1] += spread.sum()
            sums[size, size - 1 :] += error.sum(), (np.logaddexp(0, score) - label * score).sum(), len(label)
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(size + 1), pa.int32()), "sums": list(sums)})

    return run


def _added(lines: pa.Table) -> pa.Table:
    total = np.sum([line.values.to_numpy() for line in lines.column("sums")], axis=0)
    return pa.table({"line": lines.column("line")[:1], "sums": [total]})


def fit_odds(rows: DataFrame, levels: list[np.ndarray], penalty: float, tolerance: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression of ``label`` on one indicator per level of every other column, then the intercept.

    They minimise the mean loss plus ``penalty`` times the sum of squared weights. Newton's method needs some
    six passes over the rows, however rare a level is. A step that raises the loss is halved.
    """
    size, schema = sum(map(len, levels)) + 1, "line int, sums array<double>"
    ridge = np.append(np.full(size - 1, 2 * penalty), 0.0)
    weights, step, best = np.zeros(size), np.zeros(size), np.inf
    while True:
        parts = rows.mapInArrow(_curvature(levels, weights + step), schema)
        sums = np.array([r.sums for r in parts.groupBy("line").applyInArrow(_added, schema).orderBy("line").toLocalIterator()])
        n = sums[size, size + 1]
        loss = sums[size, size] / n + (ridge * (weights + step) ** 2).sum() / 2
        if loss > best + 1e-12:
            step = step / 2
            continue
        weights, best = weights + step, loss
        upper = np.triu(sums[:size, :size]) / n
        step = -np.linalg.solve(upper + np.triu(upper, 1).T + np.diag(ridge), sums[size, :size] / n + ridge * weights)
        if np.abs(step).max() < tolerance:
            return weights + step


def severity_odds(details: DataFrame, columns: Sequence[str], penalty: float = 0.0005) -> DataFrame:
    """Odds ratio of being killed or hospitalised for every value of every column, all others held equal.

    Logistic regression on one indicator per value; ``penalty`` times the sum of squared weights keeps them
    finite and makes a column's ratios multiply to 1. No rows if all persons or none are hurt that badly.
    """
    rows = details.where(F.col("severity").between(1, 4)).select((F.col("severity") >= HOSPITALISED).cast("double").alias("label"), *columns)
    counts = severity_by_value(details, columns).select(
        "column_name", "value", (F.col("n_1") + F.col("n_2") + F.col("n_3") + F.col("n_4")).alias("persons"), (F.col("n_3") + F.col("n_4")).alias("severe")
    )
    spark, schema = details.sparkSession, "column_name string, value int, weight double"
    sides = rows.agg(F.min("label"), F.max("label")).first()
    if sides[0] == sides[1]:
        found = []
    else:
        present = rows.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
        fitted = fit_odds(rows, [np.array(present[c]) for c in columns], penalty)
        found = [(c, v, float(w)) for (c, v), w in zip([(c, v) for c in columns for v in present[c]], fitted)]
    weights = spark.createDataFrame(found, schema)
    return counts.join(weights, ["column_name", "value"]).select("column_name", "value", "persons", "severe", F.exp("weight").alias("odds_ratio"))
