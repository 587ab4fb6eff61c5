"""Global positions of a sorted column without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted instead; each task
numbers its own rows, one small aggregate counts the rows per partition, and
a cumulative offset per partition (one row per partition, broadcast) turns
local numbers into global positions.  Ties hold equal values, so which of
them takes which position does not change the result.

A range sort keeps equal values together, so a value that most rows share makes
one large task.  Where only the value is wanted, :func:`sorted_values` ranks
counts of values instead and has no such task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_segments.operators.lineage import cut

#: Most rows that one count stands for in :func:`sorted_values`, on average.
RUN = 10_000


def with_positions(df: DataFrame, value: str, pos: str = "pos", weight: str | None = None) -> DataFrame:
    """Add ``pos`` = 0-based place of each row in ascending ``value`` order.

    With ``weight``, a row takes up that many places and ``pos`` is its first.
    """
    ordered = cut(
        df.repartitionByRange(F.col(value))
        .sortWithinPartitions(value)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    if weight is None:
        places, local = F.count(F.lit(1)), F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)
    else:
        earlier = Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
        places, local = F.sum(weight), F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    sizes = ordered.groupBy("__part").agg(places.alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    return (
        ordered.withColumn("__local", local)
        .join(F.broadcast(offsets), "__part")
        .withColumn(pos, (F.col("__off") + F.col("__local")).cast("long"))
        .drop("__part", "__mid", "__off", "__local")
    )


def sorted_values(df: DataFrame, value: str, pos: str = "pos") -> DataFrame:
    """``pos`` and ``value`` of every row, in ascending order of ``value``.

    Equal values are counted in runs of about :data:`RUN` rows, the runs are
    ranked, and each is then written out in full by a task of its own choice.
    """
    # Rows of a task are numbered in order, so a stretch of numbers is a run.
    run = F.floor(F.monotonically_increasing_id() / F.lit(RUN))
    runs = df.select(value, run.alias("__run")).groupBy(value, "__run").agg(F.count(F.lit(1)).alias("__rows"))
    placed = with_positions(runs.drop("__run"), value, "__first", "__rows")
    last = F.col("__first") + F.col("__rows") - 1
    return placed.repartition("__first").select(F.explode(F.sequence("__first", last)).alias(pos), value)
