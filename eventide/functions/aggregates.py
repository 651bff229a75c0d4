"""Integer-mean helpers written with built-in expressions.

Means are aggregated as exact ``sum`` and ``count`` (both partial-aggregated
map-side), and divided afterwards with integer division so that large epoch
values never lose precision through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(num: str, den: str) -> Column:
    """``num div den`` (toward zero) on two long columns; NULL when ``den`` is 0 or NULL."""
    return F.expr(f"CASE WHEN {den} = 0 THEN NULL ELSE {num} div {den} END")


def flooring_div(num: str, den: str) -> Column:
    """``floor(num / den)`` on two long columns, exact for any magnitude; NULL when ``den`` is 0."""
    return F.expr(
        f"CASE WHEN {den} = 0 THEN NULL "
        f"WHEN {num} % {den} != 0 AND (({num} < 0) != ({den} < 0)) THEN ({num} div {den}) - 1 "
        f"ELSE {num} div {den} END")
