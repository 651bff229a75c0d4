"""Page-click helpers: URL normalisation and parsing of comma-separated click lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.checked import both_outcomes, checked_rows

_INTEGER = r"^[+-]?[0-9]+$"


def page_of(url: Column) -> Column:
    """The page path of a URL: blanks trimmed, everything from the first '?' cut off."""
    return F.substring_index(F.trim(url), "?", 1)


def strip_blanks_tabs(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def checked_click_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse ``user, url, ts`` lines into clicks (``accepted``) or leave them as they are (``rejected``).

    A line splits at every ','; it parses when there are exactly three fields
    and the third, trimmed of blanks and tabs, is an integer.  User and URL are
    trimmed of blanks and tabs.
    """
    parts = F.split(F.col(column), ",", -1)
    ts_text = strip_blanks_tabs(F.get(parts, F.lit(2)))
    ok = (F.size(parts) == 3) & ts_text.rlike(_INTEGER) & ts_text.try_cast("long").isNotNull()
    click = [strip_blanks_tabs(F.get(parts, F.lit(0))).alias("user"), strip_blanks_tabs(F.get(parts, F.lit(1))).alias("url"),
             ts_text.try_cast("long").alias("ts")]
    return checked_rows(lines, ok, click, lines.columns)


def parse_click_lines(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """``user, url, ts`` lines split into (clicks, rejected lines)."""
    return both_outcomes(checked_click_lines(lines, column))
