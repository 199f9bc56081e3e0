"""Column expressions that clean the registry's raw text codes.

Every raw code column is text exactly as delivered: ``-1`` marks "unknown",
and a value may be wrapped in double quotes, in parentheses or carry blanks
around it. Cleaning is split in two steps so that each raw value is
normalised once:

* a *text* step (``strip_edges``, ``strip_parentheses``, the letter mapping
  of the pedestrian action) that only removes or maps characters;
* a *typing* step (``code_from_text``, ``hour_from_text``) that turns the
  normalised text into an integer, or NULL when it is not one.

All of them are built-in expressions (``trim``, ``translate``, ``rlike``,
``try_cast``) that compile into whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters around a value (the same set as the regular-expression class \s).
BLANKS = " \t\n\r\f\v"
# An optionally signed decimal integer, the only accepted code form.
_INTEGER = r"^[+-]?[0-9]+$"
# The missing-value marker of the registry files.
MISSING_MARKER = "-1"


def strip_edges(c: Column) -> Column:
    """Remove surrounding blanks and double quotes."""
    return F.trim(c, F.lit(BLANKS + '"'))


def strip_parentheses(c: Column) -> Column:
    """Remove every opening and closing parenthesis."""
    return F.translate(c, "()", "")


def remove_blanks_and_quotes(c: Column) -> Column:
    """Remove every blank and double quote, wherever it stands."""
    return F.translate(c, BLANKS + '"', "")


def code_from_text(s: Column) -> Column:
    """Code rule on normalised text: ``-1`` gives 0, an integer gives itself, anything else NULL."""
    return (
        F.when(s == MISSING_MARKER, F.lit(0))
        .when(s.rlike(_INTEGER), s.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_code(c: Column) -> Column:
    """Apply the code rule to a raw value (blanks and quotes stripped first)."""
    return code_from_text(strip_edges(c))


def parse_paren_code(c: Column) -> Column:
    """Code rule after removing parentheses, as used by the road-place fields."""
    return parse_code(strip_parentheses(c))


def is_missing_marker(c: Column, parentheses: bool = False) -> Column:
    """True when the raw value is the unknown marker ``-1`` once cleaned."""
    v = strip_parentheses(c) if parentheses else c
    return F.coalesce(strip_edges(v) == MISSING_MARKER, F.lit(False))


def recode_severity(code: Column) -> Column:
    """Swap 2 and 4 so that severity is ordinal.

    File coding: 1 unharmed, 2 killed, 3 hospitalised, 4 slightly injured.
    Result: 0 unknown, 1 unharmed, 2 slightly injured, 3 hospitalised, 4 killed.
    """
    return F.when(code == 2, F.lit(4)).when(code == 4, F.lit(2)).otherwise(code)


def parse_severity(c: Column) -> Column:
    """Raw severity text to the ordinal scale (NULL when unparsable)."""
    return recode_severity(parse_code(c))


def map_action_letters(s: Column) -> Column:
    """Pedestrian action letters on stripped text: A means 10 and B means 0."""
    return F.when(s == "A", F.lit("10")).when(s == "B", F.lit("0")).otherwise(s)


def parse_pedestrian_action(c: Column) -> Column:
    """Pedestrian action: the letter codes A and B mean 10 and 0, then the code rule."""
    return code_from_text(map_action_letters(strip_edges(c)))


def hour_from_text(s: Column) -> Column:
    """Hour from a clock time without blanks or quotes.

    With a colon or a dot, the hour is the integer before the first of them
    (``17:45``, ``17.45``, ``1:05`` and ``01.05``); otherwise it is the integer
    formed by the first two characters (``1745`` gives 17).
    """
    head = F.when(s.contains(":") | s.contains("."), F.regexp_extract(s, r"^([^:.]*)", 1)).otherwise(
        F.substring(s, 1, 2)
    )
    return F.when(head.rlike(_INTEGER), head.try_cast("int")).otherwise(F.lit(None).cast("int"))


def parse_hour(c: Column) -> Column:
    """Hour of the day from a raw clock time."""
    return hour_from_text(remove_blanks_and_quotes(c))


def clean_vehicle_id(c: Column) -> Column:
    """Vehicle id without double quotes, otherwise kept exactly (blanks, no-break spaces)."""
    return F.translate(c, '"', "")


def parse_id(c: Column) -> Column:
    """Accident id text (blanks and quotes stripped) to ``bigint``; NULL when not an integer."""
    s = strip_edges(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def names_where(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the order given.

    Built with ``concat_ws`` (which skips NULLs) and ``split`` so that it stays
    in generated code; names never contain a comma.
    """
    joined = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def bad_columns(checks: list[tuple[str, Column]]) -> Column:
    """Names of the columns whose cleaned value is NULL, in the order given."""
    return names_where([(name, value.isNull()) for name, value in checks])
