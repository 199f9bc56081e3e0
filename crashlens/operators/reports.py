"""Frequency reports and severity shares.

Every report is a ``groupBy().agg()``: partial aggregation runs before the
shuffle, so the shuffled data is one row per group per task however skewed
the input is. Percentages divide each group count by its subset's total,
taken with a window over the already-aggregated rows (a handful of rows),
never by pulling a total back to the Python driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EQUIPMENT_SLOTS = ("equipment_1", "equipment_2", "equipment_3")
FIRST_SLOT = ("equipment_1",)


def frequency(
    df: DataFrame,
    by: Sequence[str | Column],
    where: Column | None = None,
    grain: str = "person",
) -> DataFrame:
    """Row count (``grain="person"``) or distinct accidents (``grain="accident"``) per group as ``n``."""
    if where is not None:
        df = df.where(where)
    if grain == "person":
        n = F.count(F.lit(1))
    elif grain == "accident":
        n = F.count_distinct("accident_id")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return df.groupBy(*by).agg(n.alias("n"))


def count_by(details: DataFrame, column: str) -> DataFrame:
    """Person rows per value of ``column``."""
    return frequency(details, [column])


def accidents_by(details: DataFrame, column: str) -> DataFrame:
    """Distinct accidents per value of ``column``.

    Each accident has one value, so the count is taken on the distinct
    ``(column, accident_id)`` pairs; partial aggregation removes repeated
    person rows of an accident before they are shuffled.
    """
    pairs = details.select(column, "accident_id").distinct()
    return pairs.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def severity_by(details: DataFrame, condition: str) -> DataFrame:
    """Cross-tab of a condition against the accident's worst injury, in person rows."""
    return frequency(details, [condition, "max_severity"])


def severity_by_gender(details: DataFrame) -> DataFrame:
    """Drivers' own recoded severity by gender, in person rows."""
    return frequency(details, ["gender", "severity"], where=F.col("user_type") == 1)


def driver_age(details: DataFrame) -> Column:
    """Age in the accident year; an unknown birth year (0) gives the year itself."""
    return (F.col("year") - F.col("birth_year")).cast("int")


def count_by_age(details: DataFrame, drop_unknown: bool = False) -> DataFrame:
    """Drivers by exact age, optionally without unknown birth years."""
    cond = F.col("user_type") == 1
    if drop_unknown:
        cond = cond & (F.col("birth_year") != 0)
    return frequency(details, [driver_age(details).alias("age")], where=cond)


def top_values(details: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``column``, ties by ascending value.

    The limit is the feature here; Spark plans it as a top-k
    (``TakeOrderedAndProject``) over the aggregated rows.
    """
    return count_by(details, column).orderBy(F.desc("n"), F.asc(column)).limit(k)


def _subset_predicate(slots: Sequence[str], equipped: bool) -> Column:
    if equipped:
        cond = F.lit(False)
        for s in slots:
            cond = cond | (F.col(s) > 0)
    else:
        cond = F.lit(True)
        for s in slots:
            cond = cond & (F.col(s) == 0)
    return cond


def severity_share(persons: DataFrame, equipped: bool, slots: Sequence[str] = EQUIPMENT_SLOTS) -> DataFrame:
    """Severity distribution in percent within an equipment subset.

    ``equipped=True`` keeps persons with any of ``slots`` above 0; ``False``
    keeps persons with every slot equal to 0. An empty subset gives no rows.
    """
    counts = persons.where(_subset_predicate(slots, equipped)).groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("severity", (F.col("n") * F.lit(100.0) / total).alias("pct"))


def severity_share_by_user_type(persons: DataFrame) -> DataFrame:
    """Percent of each severity among the persons of a user type with, and without, safety equipment.

    Persons with any slot above 0 are equipped, those with 0 in every slot are not; others are left out.
    """
    slots = [F.col(c) for c in EQUIPMENT_SLOTS]
    equipped = F.when(F.greatest(*slots) > 0, True).when((F.greatest(*slots) == 0) & (F.least(*slots) == 0), False)
    counts = persons.select("user_type", equipped.alias("equipped"), "severity").where(F.col("equipped").isNotNull())
    counts = counts.groupBy("user_type", "equipped", "severity").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("user_type", "equipped"))
    return counts.select("*", (100 * F.col("n") / total).alias("pct"))


def equipment_totals(persons: DataFrame) -> DataFrame:
    """Sizes of the four equipment subsets, in one pass and one row."""
    return persons.agg(
        F.count_if(_subset_predicate(EQUIPMENT_SLOTS, True)).alias("equipped_any"),
        F.count_if(_subset_predicate(EQUIPMENT_SLOTS, False)).alias("unequipped_all"),
        F.count_if(_subset_predicate(FIRST_SLOT, True)).alias("equipped_first"),
        F.count_if(_subset_predicate(FIRST_SLOT, False)).alias("unequipped_first"),
    )


def compare_equipment_shares(persons: DataFrame) -> DataFrame:
    """All-slot and first-slot shares side by side, per severity.

    One aggregate over the persons gives the count of each severity in all
    four subsets; the percentages follow from window totals over those few rows.
    """
    subsets = {
        "pct_equipped_any": _subset_predicate(EQUIPMENT_SLOTS, True),
        "pct_equipped_first": _subset_predicate(FIRST_SLOT, True),
        "pct_unequipped_all": _subset_predicate(EQUIPMENT_SLOTS, False),
        "pct_unequipped_first": _subset_predicate(FIRST_SLOT, False),
    }
    counts = persons.groupBy("severity").agg(*[F.count_if(p).alias(name) for name, p in subsets.items()])
    whole = Window.partitionBy()
    pct = [
        F.when(F.col(name) > 0, F.col(name) * F.lit(100.0) / F.sum(name).over(whole)).alias(name) for name in subsets
    ]
    present = F.lit(False)
    for name in subsets:
        present = present | (F.col(name) > 0)
    return counts.where(present).select("severity", *pct)


def killed_share_by_condition(details: DataFrame) -> DataFrame:
    """Persons, persons killed and the killed percentage per light, weather and surface."""
    return (
        details.groupBy("light", "weather", "surface")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("severity") == 4).alias("killed"))
        .withColumn("killed_pct", F.col("killed") * F.lit(100.0) / F.col("persons"))
    )


def approx_accidents_by_month(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accidents per year and month."""
    return details.groupBy("year", "month").agg(F.approx_count_distinct("accident_id", rsd).alias("n"))


def age_quantiles_by_severity(details: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of drivers' age per recoded severity (known birth years only)."""
    drivers = details.where((F.col("user_type") == 1) & (F.col("birth_year") != 0))
    q = F.percentile_approx(driver_age(drivers), [0.25, 0.5, 0.75], accuracy)
    return (
        drivers.groupBy("severity")
        .agg(q.alias("q"))
        .select("severity", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    )


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in ascending key order (probe lookups and severity shares).

    Reports are small aggregates, so the range-partitioned sort is cheap.
    """
    return df.orderBy(*[F.asc(k) for k in keys])


def sort_by_count(df: DataFrame, key: str, within: str | None = None) -> DataFrame:
    """Busiest first: ``n`` descending, ties by ascending ``key``.

    With ``within`` (the severity column of a cross-tab), rows are grouped by
    it in ascending order first.
    """
    order = ([F.asc(within)] if within else []) + [F.desc("n"), F.asc(key)]
    return df.orderBy(*order)


def study_reports(details: DataFrame) -> DataFrame:
    """The study's eight reports in one pass: ``report, value, severity, n`` in person rows.

    ``severity`` is the accident's worst injury for light, weather and surface, the driver's own for gender, else
    null. Gender and age count drivers only.
    """

    def line(report: str, value: Column, severity: Column | None = None) -> Column:
        second = F.lit(None).cast("int") if severity is None else severity
        return F.struct(F.lit(report).alias("report"), value.alias("value"), second.alias("severity"))

    driver = F.col("user_type") == 1
    lines = [
        *[line(c, F.col(c)) for c in ("month", "hour", "maneuver")],
        *[line(c, F.col(c), F.col("max_severity")) for c in ("light", "weather", "surface")],
        F.when(driver, line("gender", F.col("gender"), F.col("severity"))),
        F.when(driver, line("age", F.col("year") - F.col("birth_year"))),
    ]
    rows = details.select(F.explode(F.array(*lines)).alias("r")).where("r is not null")
    return rows.groupBy("r.report", "r.value", "r.severity").agg(F.count(F.lit(1)).alias("n"))


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """The study's reports over two states of the details table, side by side."""
    none = F.lit(0).cast("bigint")
    old = study_reports(before).withColumnRenamed("n", "n_before").withColumn("n_after", none)
    new = study_reports(after).withColumnRenamed("n", "n_after").withColumn("n_before", none)
    return old.unionByName(new).groupBy("report", "value", "severity").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )


def severity_by_value(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For every value of every column, its persons by severity 1 to 4 (``n_1`` to ``n_4``)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    rows = details.where(F.col("severity").between(1, 4)).select("severity", F.explode(pairs).alias("p"))
    return rows.groupBy("p.column_name", "p.value").agg(
        *[F.count(F.when(F.col("severity") == s, 1)).alias(f"n_{s}") for s in range(1, 5)]
    )


def severity_factors(counts: DataFrame) -> DataFrame:
    """How strongly each column goes with severity: chi-square and Cramer's V from ``severity_by_value`` counts.

    ``cramers_v`` is null where the column or the severity has a single value.
    """
    classes = range(1, 5)
    totals = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("levels"), *[F.sum(f"n_{s}").alias(f"all_{s}") for s in classes])
    persons = sum((F.col(f"all_{s}") for s in classes[1:]), F.col("all_1"))
    here = sum((F.col(f"n_{s}") for s in classes[1:]), F.col("n_1"))

    def part(s: int) -> Column:
        expected = here * (F.col(f"all_{s}") / persons)
        return F.when(F.col(f"all_{s}") > 0, F.pow(F.col(f"n_{s}") - expected, 2) / expected).otherwise(0.0)

    present = sum((F.when(F.col(f"all_{s}") > 0, 1).otherwise(0) for s in classes[1:]), F.when(F.col("all_1") > 0, 1).otherwise(0))
    smaller = F.least("levels", present.cast("bigint"))
    cells = counts.join(totals, "column_name").select(
        "column_name", "levels", persons.alias("persons"), smaller.alias("k"), sum((part(s) for s in classes[1:]), part(1)).alias("x")
    )
    sums = cells.groupBy("column_name", "levels", "persons", "k").agg(F.sum("x").alias("chi_square"))
    v = F.when(F.col("k") > 1, F.least(F.lit(1.0), F.sqrt(F.col("chi_square") / (F.col("persons") * (F.col("k") - 1)))))
    return sums.select("column_name", "levels", "chi_square", v.alias("cramers_v"))
