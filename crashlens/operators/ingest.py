"""Ingest jobs: raw registry rows to typed tables plus a quarantine.

Each of the four raw tables (characteristics, places, persons, vehicles) has
a *layout*: the typed output columns, the raw column each one is read from
and the cleaning rule applied. ``clean(raw, layout)`` is a single narrow
projection: it adds the typed columns and ``bad_columns``, the names of the
raw columns that were NULL or failed their rule. Valid rows have an empty
``bad_columns``; the other rows form the quarantine. Nothing shuffles, so an
ingest job scales linearly with the input and keeps Parquet column pruning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import cleaning as cl


def _identity(c: Column) -> Column:
    return c


@dataclass(frozen=True)
class Field:
    """One typed output column: its name, the raw column and the two cleaning steps.

    ``text`` normalises the raw string (strips, removes or maps characters);
    ``typed`` turns the normalised text into the output value or NULL.
    """

    name: str
    source: str
    text: Callable[[Column], Column]
    typed: Callable[[Column], Column]
    dtype: str = "int"
    parentheses: bool = False

    def rule(self, raw: Column) -> Column:
        """Both steps on a raw column."""
        return self.typed(self.text(raw))


@dataclass(frozen=True)
class Layout:
    """How one raw table maps to its typed table."""

    table: str
    fields: tuple[Field, ...]
    # Columns copied unchanged before and after the cleaned ones.
    head: tuple[str, ...] = ("accident_id",)
    tail: tuple[str, ...] = ("received_at",)

    @property
    def output_columns(self) -> list[str]:
        return [*self.head, *[f.name for f in self.fields], *self.tail]

    @property
    def source_columns(self) -> list[str]:
        return [*self.head, *[f.source for f in self.fields], *self.tail]

    @property
    def code_fields(self) -> list[Field]:
        return [f for f in self.fields if f.dtype == "int"]


def _code(name: str) -> Field:
    return Field(name, name, cl.strip_edges, cl.code_from_text)


def _paren(name: str) -> Field:
    return Field(
        name, name, lambda c: cl.strip_edges(cl.strip_parentheses(c)), cl.code_from_text, parentheses=True
    )


def _vehicle_id() -> Field:
    return Field("vehicle_id", "vehicle_id", cl.clean_vehicle_id, _identity, "string")


CHARACTERISTICS = Layout(
    "crashes",
    (
        _code("day"),
        _code("month"),
        _code("year"),
        Field("hour", "time_of_day", cl.remove_blanks_and_quotes, cl.hour_from_text),
        _code("light"),
        _code("agglomeration"),
        _code("intersection"),
        _code("weather"),
        _code("collision_type"),
    ),
)

PLACES = Layout(
    "crash_places",
    (
        _code("road_category"),
        _code("traffic_regime"),
        _paren("lane_count"),
        _paren("cycle_lane"),
        _paren("longitudinal_profile"),
        _paren("upstream_marker"),
        _paren("upstream_distance"),
        _paren("plan_layout"),
        _paren("surface"),
        _paren("infrastructure"),
        _paren("situation"),
        _paren("near_school"),
    ),
)

PERSONS = Layout(
    "road_users",
    (
        _vehicle_id(),
        _code("user_type"),
        Field("severity", "severity", cl.strip_edges, lambda s: cl.recode_severity(cl.code_from_text(s))),
        _code("gender"),
        _code("birth_year"),
        _code("equipment_1"),
        _code("equipment_2"),
        _code("equipment_3"),
        _code("pedestrian_location"),
        Field(
            "pedestrian_action",
            "pedestrian_action",
            lambda c: cl.map_action_letters(cl.strip_edges(c)),
            cl.code_from_text,
        ),
        _code("pedestrian_alone"),
    ),
)

VEHICLES = Layout(
    "crash_vehicles",
    (
        _vehicle_id(),
        _code("vehicle_type"),
        _code("fixed_obstacle"),
        _code("movable_obstacle"),
        _code("impact_point"),
        _code("maneuver"),
        _code("motor"),
    ),
)

LAYOUTS: dict[str, Layout] = {
    "characteristics": CHARACTERISTICS,
    "places": PLACES,
    "persons": PERSONS,
    "vehicles": VEHICLES,
}


def _text_name(f: Field) -> str:
    return f"_text_{f.name}"


def clean(raw: DataFrame, layout: Layout) -> DataFrame:
    """Typed columns of ``layout`` plus ``bad_columns`` for every raw row.

    Copies and versions are kept; a row is valid when ``bad_columns`` is empty.
    Three stacked projections keep every step evaluated once per value: the
    normalised text of each field, its typed value, then the list of fields
    whose typed value is NULL. (The optimizer keeps projections apart when
    merging them would repeat a non-trivial expression.)
    """
    texts = raw.select(
        *[F.col(c) for c in layout.head],
        *[f.text(F.col(f.source)).alias(_text_name(f)) for f in layout.fields],
        *[F.col(c) for c in layout.tail],
    )
    typed = texts.select(
        *[F.col(c) for c in layout.head],
        *[f.typed(F.col(_text_name(f))).cast(f.dtype).alias(f.name) for f in layout.fields],
        *[F.col(c) for c in layout.tail],
    )
    checks = [(f.source, F.col(f.name)) for f in layout.fields]
    return typed.select("*", cl.bad_columns(checks).alias("bad_columns"))


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows and the given columns, behind a one-element ``inline``.

    The optimizer moves a filter below a projection by substituting the
    projected expressions into the condition; below the cleaning projections
    that would re-run every trim, pattern match and cast inside the filter (at
    about four times the cost). A generator's output cannot be substituted, so
    a filter placed after this fence tests the values already computed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def _all_parsed(layout: Layout) -> Column:
    cond = F.lit(True)
    for f in layout.fields:
        cond = cond & F.col(f.name).isNotNull()
    return cond


def valid_rows(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Rows of a cleaned table that passed every rule, in output column order."""
    return fence(cleaned, layout.output_columns).where(_all_parsed(layout))


def rejected_rows(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Quarantine: rejected rows with their accident id and offending columns."""
    kept = ["accident_id", "bad_columns", "received_at"]
    return fence(cleaned, kept).where(F.size("bad_columns") > 0).select(F.lit(layout.table).alias("source"), *kept)


def ingest(raw: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Clean a raw table and return ``(valid, quarantine)``."""
    cleaned = clean(raw, layout)
    return valid_rows(cleaned, layout), rejected_rows(cleaned, layout)


def ingest_characteristics(crashes: DataFrame) -> DataFrame:
    """Valid typed characteristics rows, copies and versions kept."""
    return valid_rows(clean(crashes, CHARACTERISTICS), CHARACTERISTICS)


def ingest_places(crash_places: DataFrame) -> DataFrame:
    """Valid typed road-place rows, copies kept."""
    return valid_rows(clean(crash_places, PLACES), PLACES)


def ingest_persons(road_users: DataFrame) -> DataFrame:
    """Valid typed persons with ordinal severity, copies kept (there is no person key)."""
    return valid_rows(clean(road_users, PERSONS), PERSONS)


def ingest_vehicles(crash_vehicles: DataFrame) -> DataFrame:
    """Valid typed vehicle rows, copies kept."""
    return valid_rows(clean(crash_vehicles, VEHICLES), VEHICLES)


def raw_severity(road_users: DataFrame) -> DataFrame:
    """Severity as filed (no 2/4 swap) for every row whose severity parses."""
    code = cl.parse_code(F.col("severity"))
    return road_users.select("accident_id", code.alias("raw_severity")).where(
        F.col("raw_severity").isNotNull()
    )


def person_vehicles(road_users: DataFrame) -> DataFrame:
    """Accident and vehicle id of every raw person row, the invalid ones too; no code is parsed."""
    return road_users.select("accident_id", cl.clean_vehicle_id(F.col("vehicle_id")).alias("vehicle_id"))


def person_equipment(persons: DataFrame) -> DataFrame:
    """The columns the equipment analyses use, one row per valid person."""
    return persons.select("accident_id", "severity", "equipment_1", "equipment_2", "equipment_3", "user_type")
