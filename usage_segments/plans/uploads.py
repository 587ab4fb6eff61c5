"""Taking in usage exports that arrive as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.operators.lineage import cut
from usage_segments.plans.current import latest_rows
from usage_segments.plans.integrate import KEY
from usage_segments.sources import sinks
from usage_segments.sources.csv_files import UNREADABLE, read_csv, write_csv
from usage_segments.sources.tables import USAGE_SCHEMA, nan_to_null

CURRENT = "current_usage"
SET_ASIDE = "unreadable_usage"


def take_in_usage(spark: SparkSession, uploads: str | list[str], root: str) -> DataFrame:
    """Bring the usage table under ``root`` up to date with uploaded CSV files.

    The table keeps each subscriber's row with the latest ``extracted_at``,
    whole, from the uploads and the table so far; so taking a file in again
    changes nothing. It is published as headed CSV. Lines that don't fit the
    column types, or name no subscriber or time, go to ``unreadable_usage``
    beside it. Returns the table.

    Uploads may run at the same time: one that finds a table published since it
    began merges it with its own and publishes again, so neither loses rows. If it
    fails before that, take its files in again.
    """
    lines = cut(read_csv(spark, uploads, USAGE_SCHEMA))
    fits = F.col(UNREADABLE).isNull() & F.col(KEY).isNotNull() & F.col("extracted_at").isNotNull()
    text = F.coalesce(F.col(UNREADABLE), F.to_csv(F.struct(*USAGE_SCHEMA.names)))
    sinks.publish(lines.where(~fits).select(text.alias("line")), root, SET_ASIDE)

    rows = nan_to_null(lines.where(fits).drop(UNREADABLE))
    known = sinks.versions(spark, root, CURRENT)
    unmerged = known[-1:]
    while True:
        for version in unmerged:
            rows = rows.unionByName(read_csv(spark, version, USAGE_SCHEMA).drop(UNREADABLE))
        path = sinks.new_path(root, CURRENT)
        write_csv(latest_rows(rows, ("extracted_at",)), path)
        rows = read_csv(spark, path, USAGE_SCHEMA).drop(UNREADABLE)
        # Whichever of several uploads ends last finds the others' tables here.
        complete = sinks.versions(spark, root, CURRENT)
        unmerged = [v for v in complete if v not in known and not v.endswith(path.rsplit("/", 1)[-1])]
        if not unmerged:
            return rows
        known = complete
