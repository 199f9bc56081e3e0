"""Named jobs over a dataset folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the registry tables as ``<table>.parquet``. Results are
lazy plans; callers write, show or collect them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import accidents as acc
from crashlens.operators import insights as ins
from crashlens.operators import reports as rep
from crashlens.operators.ingest import CHARACTERISTICS, LAYOUTS, PLACES, clean, valid_rows
from crashlens.operators.matching import match_persons_to_vehicles as match_vehicles
from crashlens.operators.model import ENCODED_COLUMNS
from crashlens.plans.study import Study, materialize, stored_meanwhile
from crashlens.session import work_dir

# ---------------------------------------------------------------- ingest


def _ingested(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Clean a raw table in one pass into a new work folder and scan its valid rows.

    The folder is partitioned by ``valid``: the rejected rows stay there with their bad columns.
    """
    layout, folder = LAYOUTS[kind], work_dir(spark, f"ingest-{kind}")
    cleaned = clean(Study(spark, base_dir).raw_tables()[kind], layout).withColumn("valid", F.size("bad_columns") == 0)
    cleaned.write.partitionBy("valid").parquet(folder)
    return spark.read.schema(cleaned.schema).parquet(folder).where("valid").select(*layout.output_columns)


def ingest_characteristics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed characteristics and their quarantine; return the valid rows (copies and versions kept)."""
    return _ingested(spark, base_dir, "characteristics")


def ingest_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed road places and their quarantine; return the valid rows (copies kept)."""
    return _ingested(spark, base_dir, "places")


def ingest_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed persons with ordinal severity and their quarantine; return the valid rows (copies kept)."""
    return _ingested(spark, base_dir, "persons")


def ingest_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed vehicles and their quarantine; return the valid rows (copies kept)."""
    return _ingested(spark, base_dir, "vehicles")


def person_equipment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accident, severity, equipment slots and user type of each valid person."""
    return Study(spark, base_dir).person_equipment


def raw_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity as filed, per person row whose severity parses."""
    return Study(spark, base_dir).raw_severity


def latest_crash_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently received valid version of each accident."""
    return Study(spark, base_dir).latest


# ---------------------------------------------------------------- accident tables


def accident_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count and worst recoded injury per accident."""
    return Study(spark, base_dir).summary


def persons_per_accident(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count per accident, unharmed included."""
    return acc.persons_per_accident(Study(spark, base_dir).persons)


def max_severity_per_accident(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst recoded injury per accident."""
    return acc.max_severity_per_accident(Study(spark, base_dir).persons)


def accident_details(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the person-level details table (to ``path`` or a new work folder) and return a scan of it."""
    return materialize(spark, Study(spark, base_dir).details(), "details", path)


def _details(spark: SparkSession, base_dir: str, stored: str | None) -> DataFrame:
    """The details table: the one that ``accident_details`` wrote to ``stored``, or else joined anew."""
    return spark.read.parquet(stored) if stored else Study(spark, base_dir).details()


def lookup_person_count(spark: SparkSession, base_dir: str, ids: Sequence[int] = acc.DEFAULT_COUNT_IDS) -> DataFrame:
    """Head count carried in details for the accidents ``ids``."""
    return acc.lookup_person_count(Study(spark, base_dir, accidents=ids).details(), ids)


def recount_persons(spark: SparkSession, base_dir: str, ids: Sequence[int] = acc.DEFAULT_COUNT_IDS) -> DataFrame:
    """Person rows per accident in ``ids``, counted from the persons file."""
    return acc.recount_persons(Study(spark, base_dir, accidents=ids).raw_severity, ids)


def lookup_max_severity(spark: SparkSession, base_dir: str, ids: Sequence[int] = acc.DEFAULT_SEVERITY_IDS) -> DataFrame:
    """Worst recoded injury carried in details for the accidents ``ids``."""
    return acc.lookup_max_severity(Study(spark, base_dir, accidents=ids).details(), ids)


def max_raw_severity(spark: SparkSession, base_dir: str, ids: Sequence[int] = acc.DEFAULT_SEVERITY_IDS) -> DataFrame:
    """Largest filed severity code per accident in ``ids``."""
    return acc.max_raw_severity(Study(spark, base_dir, accidents=ids).raw_severity, ids)


def reconcile_summary(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Details head count and worst injury against a recount, for every accident."""
    return acc.reconcile_summary(_details(spark, base_dir, details), Study(spark, base_dir).summary)


def sql_over_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register persons, raw_severity and details as views; return a summary query over them."""
    Study(spark, base_dir).register_views()
    return spark.sql(
        "SELECT 'persons' AS view_name, count(*) AS rows FROM persons "
        "UNION ALL SELECT 'raw_severity', count(*) FROM raw_severity "
        "UNION ALL SELECT 'details', count(*) FROM details"
    )


# ---------------------------------------------------------------- reports
# Given the path of a stored details table, a report reads that instead of joining the registry's tables again.


def severity_by_light(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Light condition against the accident's worst injury, in person rows."""
    return rep.severity_by(_details(spark, base_dir, details), "light")


def severity_by_weather(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Weather against the accident's worst injury, in person rows."""
    return rep.severity_by(_details(spark, base_dir, details), "weather")


def severity_by_surface(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Road surface against the accident's worst injury, in person rows."""
    return rep.severity_by(_details(spark, base_dir, details), "surface")


def severity_by_gender(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Drivers' own severity by gender."""
    return rep.severity_by_gender(_details(spark, base_dir, details))


def count_by_age(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Drivers by exact age, unknown birth years included."""
    return rep.count_by_age(_details(spark, base_dir, details))


def count_by_age_known(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Drivers by exact age, unknown birth years left out."""
    return rep.count_by_age(_details(spark, base_dir, details), drop_unknown=True)


def top_maneuvers(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """The ten most frequent manoeuvres in person rows."""
    return rep.top_values(_details(spark, base_dir, details), "maneuver", 10)


def count_by_month(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Person rows per accident month."""
    return rep.count_by(_details(spark, base_dir, details), "month")


def count_by_hour(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Person rows per accident hour."""
    return rep.count_by(_details(spark, base_dir, details), "hour")


def accidents_by_month(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Distinct accidents per month."""
    return rep.accidents_by(_details(spark, base_dir, details), "month")


def accidents_by_hour(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Distinct accidents per hour."""
    return rep.accidents_by(_details(spark, base_dir, details), "hour")


def killed_share_by_condition(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Killed share of persons per light, weather and surface combination."""
    return rep.killed_share_by_condition(_details(spark, base_dir, details))


def approx_accidents_by_month(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Estimated distinct accidents per year and month, for dashboards."""
    return rep.approx_accidents_by_month(_details(spark, base_dir, details))


def age_quantiles_by_severity(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """Approximate drivers' age quartiles per severity."""
    return rep.age_quantiles_by_severity(_details(spark, base_dir, details))


def severity_share_equipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity shares of persons with equipment in any slot."""
    return rep.severity_share(Study(spark, base_dir).person_equipment, equipped=True)


def severity_share_unequipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity shares of persons with no equipment in any slot."""
    return rep.severity_share(Study(spark, base_dir).person_equipment, equipped=False)


def severity_share_equipped_first_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity shares of persons whose first slot records equipment."""
    return rep.severity_share(Study(spark, base_dir).person_equipment, equipped=True, slots=rep.FIRST_SLOT)


def severity_share_unequipped_first_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity shares of persons whose first slot records none."""
    return rep.severity_share(Study(spark, base_dir).person_equipment, equipped=False, slots=rep.FIRST_SLOT)


def equipment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the four equipment subsets."""
    return rep.equipment_totals(Study(spark, base_dir).person_equipment)


def compare_equipment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-slot and first-slot equipment shares side by side."""
    return rep.compare_equipment_shares(Study(spark, base_dir).person_equipment)


# ---------------------------------------------------------------- data quality


def severity_share_by_user_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity shares of equipped and unequipped drivers, passengers and pedestrians."""
    return rep.severity_share_by_user_type(Study(spark, base_dir).person_equipment)


def severity_factors(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """How strongly each recorded attribute goes with a person's severity."""
    columns = [c for c in ENCODED_COLUMNS if c != "max_severity"]
    counts = rep.severity_by_value(_details(spark, base_dir, details), columns)
    return rep.severity_factors(materialize(spark, counts, "severity-by-value"))


def match_persons_to_vehicles(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the persons with repaired vehicle references (to ``path`` or a new work folder) and return a scan of them."""
    s = Study(spark, base_dir)
    return materialize(spark, match_vehicles(s.persons, s.vehicles), "matched-persons", path)


# ---------------------------------------------------------------- causes and places


def severity_odds(spark: SparkSession, base_dir: str, details: str | None = None) -> DataFrame:
    """How much each recorded attribute raises or lowers the odds of being killed or hospitalised."""
    columns = [c for c in ENCODED_COLUMNS if c != "max_severity"]
    rows = _details(spark, base_dir, details).where(F.col("severity").between(1, 4)).select("severity", *columns)
    with stored_meanwhile(rows, "odds-input") as stored:
        return materialize(spark, ins.severity_odds(stored, columns), "severity-odds")


def equipment_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether safety equipment protects, by comparing occupants of the same vehicle."""
    return ins.equipment_effect(Study(spark, base_dir).persons)


def injuries_by_opponent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupants' injuries by the type of their own vehicle and of the vehicles it met."""
    s = Study(spark, base_dir)
    return ins.injuries_by_opponent(s.persons, s.vehicles)


def figures_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly accident and death figures as they stood at the end of each year."""
    s = Study(spark, base_dir)
    return ins.figures_as_of(s.raw.crashes, s.characteristics, s.persons)


def accident_stretches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of road on which accidents accumulate."""
    s = Study(spark, base_dir)
    located, numbered = replace(CHARACTERISTICS, tail=("received_at", "commune_code")), replace(PLACES, tail=("road_number",))
    accidents, places = valid_rows(clean(s.raw.crashes, located), located), valid_rows(clean(s.raw.crash_places, numbered), numbered)
    return ins.accident_stretches(accidents, places, s.persons)
