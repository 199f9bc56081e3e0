"""The whole accident study as one job that writes every result.

``run_study`` ingests the four registry tables (writing the cleaned tables
and the quarantine), writes the keyed details table once, then writes the
consistency checks, the equipment shares, the frequency reports and the
severity model and its metrics, each as its own Parquet table under one output
folder. Every report reads the written details table, so the joins run
once for the whole study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import accidents as acc
from crashlens.operators import model as ml
from crashlens.operators import quality as qa
from crashlens.operators import reports as rep
from crashlens.plans.study import Study, materialize
from crashlens.session import work_dir


def _reports(details: DataFrame, study: Study) -> dict[str, DataFrame]:
    """Every check and report of the study, in the order a reader expects them."""
    equip = study.person_equipment
    by_key, by_count = rep.sort_by_key, rep.sort_by_count
    return {
        "lookup_person_count": by_key(acc.lookup_person_count(details), "accident_id"),
        "recount_persons": by_key(acc.recount_persons(study.raw_severity), "accident_id"),
        "lookup_max_severity": by_key(acc.lookup_max_severity(details), "accident_id"),
        "max_raw_severity": by_key(acc.max_raw_severity(study.raw_severity), "accident_id"),
        "severity_share_equipped": by_key(rep.severity_share(equip, equipped=True), "severity"),
        "severity_share_unequipped": by_key(rep.severity_share(equip, equipped=False), "severity"),
        "severity_share_equipped_first_slot": by_key(
            rep.severity_share(equip, equipped=True, slots=rep.FIRST_SLOT), "severity"
        ),
        "severity_share_unequipped_first_slot": by_key(
            rep.severity_share(equip, equipped=False, slots=rep.FIRST_SLOT), "severity"
        ),
        "count_by_month": by_count(rep.count_by(details, "month"), "month"),
        "count_by_hour": by_count(rep.count_by(details, "hour"), "hour"),
        "severity_by_light": by_count(rep.severity_by(details, "light"), "light", within="max_severity"),
        "severity_by_weather": by_count(rep.severity_by(details, "weather"), "weather", within="max_severity"),
        "severity_by_surface": by_count(rep.severity_by(details, "surface"), "surface", within="max_severity"),
        "severity_by_gender": by_count(rep.severity_by_gender(details), "gender", within="severity"),
        "count_by_age": by_count(rep.count_by_age(details), "age"),
        "top_maneuvers": rep.top_values(details, "maneuver", 10),
    }


def run_study(spark: SparkSession, base_dir: str, output: str, seed: int = 0) -> DataFrame:
    """Write every result of the study under ``output``; return one row per written table."""
    study = Study(spark, base_dir)
    written: list[str] = []

    def save(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{output}/{name}")
        written.append(name)

    for name, df in study.valid_tables().items():
        save(name, df)
        setattr(study, name, spark.read.parquet(f"{output}/{name}"))  # the rest of the study reads what is written
    save("quarantine", qa.quarantine_report(study.raw_tables()))
    details = materialize(spark, study.details(keyed=True), "details", f"{output}/details")
    written.append("details")
    for name, df in _reports(details, study).items():
        save(name, df)
    fitted = ml.fit_severity_model(details, seed)
    fitted.save(f"{output}/model")
    save("severity_model", ml.model_report(fitted.predictions(), fitted.train_rows))

    parts = [
        spark.read.parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("result"), F.lit(f"{output}/{name}").alias("path"), "rows"
        )
        for name in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def severity_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole study into a new folder of the shared work area; one row per written result."""
    return run_study(spark, base_dir, work_dir(spark, "study"))
