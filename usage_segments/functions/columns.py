"""Column expressions shared by the reports, rules and profiles.

All of these stay inside whole-stage codegen: they are plain Catalyst
expressions, no Python per row.  Spark runs with ANSI mode on, where a
division by zero raises even for doubles, so every ratio goes through
:func:`ratio`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business tiers used to size packages and to snap usage (values from the
# segmentation job's package generator, in ascending order).
DATA_GB_TIERS = (0.5, 1, 2, 3, 5, 7, 10, 15, 20, 30, 50, 100)
MINUTE_TIERS = (50, 100, 150, 200, 300, 500, 750, 1000, 1500, 2000, 3000, 5000)
SMS_TIERS = (0, 50, 100, 200, 500, 1000, 2000)
INTL_MINUTE_TIERS = (0, 10, 20, 30, 50, 100, 200)

# Daypart names and the usage columns holding their call counts.
DAYPARTS = (
    ("Morning", "voice_morning_calls"),
    ("Evening", "voice_evening_calls"),
    ("Night", "voice_night_calls"),
)

# The four upstream 0/1 usage flags with the segment type each one names.
FLAG_TYPES = (
    ("call_lover", "Call User"),
    ("data_lover", "Data User"),
    ("upload_lover", "Upload User"),
    ("download_lover", "Download User"),
)


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``num / den * scale`` when ``den > 0``, else 0 (never raises under ANSI)."""
    return F.when(den > 0, num / den * F.lit(scale)).otherwise(F.lit(0.0))


def snap_to_tier(value: Column, tiers: Sequence[float]) -> Column:
    """Nearest tier to ``value``; the earlier tier on a tie; the first tier if
    the value is null or not positive.  The tiers must be ascending.

    Because distance to sorted tiers is unimodal, the nearest tier is the
    first one that is at least as close as its successor.
    """
    tiers = list(tiers)
    expr = F.lit(tiers[-1])
    for here, nxt in reversed(list(zip(tiers[:-1], tiers[1:]))):
        expr = F.when(F.abs(value - F.lit(here)) <= F.abs(value - F.lit(nxt)), F.lit(here)).otherwise(expr)
    return F.when(value.isNull() | (value <= 0), F.lit(tiers[0])).otherwise(expr)


def peak_daypart(morning: Column, evening: Column, night: Column) -> Column:
    """'Morning' if morning is the largest (ties included), else 'Evening' if
    evening is, else 'Night'.  All zero gives 'Morning'."""
    return (
        F.when((morning >= evening) & (morning >= night), F.lit("Morning"))
        .when(evening >= night, F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def level(value: Column, high: float, moderate: float, labels=("High", "Moderate", "Low")) -> Column:
    """Three-way badge: above ``high``, above ``moderate``, else the last label."""
    return F.when(value > high, F.lit(labels[0])).when(value > moderate, F.lit(labels[1])).otherwise(F.lit(labels[2]))


def half_even_text(value: Column) -> Column:
    """A number as a whole-number string rounded half to even, like Python's
    ``f"{x:.0f}"``: 2.5 -> '2', 3.5 -> '4', -0.2 -> '-0'."""
    rounded = F.bround(value.cast("double"), 0)
    # bround(-0.2) is -0.0, and Python prints that as '-0'.
    negative_zero = (rounded == 0) & (value < 0)
    return F.when(negative_zero, F.lit("-0")).otherwise(F.format_string("%.0f", rounded))
