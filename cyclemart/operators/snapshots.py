"""Point-in-time snapshots of keyed data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, split

from cyclemart.functions.columns import ColumnOrName, pushdown_barrier
from cyclemart.operators.ranking import first_per_key


def _snapshot_date_array(snapshots: Sequence[date]) -> Column:
    return split(lit(",".join(map(date.isoformat, snapshots))), ",").cast("array<date>")


def _next_snapshot_index(date_col: str, snapshots: Sequence[date]) -> Column:
    """Return the 1-based index of the first snapshot date after ``date_col``."""
    cases = [
        f"WHEN {date_col} < DATE '{snapshot}' THEN {index}"
        for index, snapshot in enumerate(snapshots, 1)
    ]
    return expr(f"CASE {' '.join(cases)} END")


def explode_to_snapshots(
    df: DataFrame, known_date_col: str, snapshots: Sequence[date]
) -> DataFrame:
    """Explode each row into one row per ``snapshot_date`` after ``known_date_col``."""
    exploded = df.withColumn(
        "snapshot_date", explode(_snapshot_date_array(sorted(set(snapshots))))
    )
    return exploded.filter(col(known_date_col) < col("snapshot_date"))


def top_row_per_snapshot(
    df: DataFrame,
    key_cols: Sequence[str],
    known_date: Column,
    order_by: Sequence[ColumnOrName],
    snapshots: Sequence[date],
) -> DataFrame:
    """Return the top row by ``order_by`` per key and ``snapshot_date``, among rows known before that date.

    Rows are deduplicated to one per key and snapshot interval before the explode, so the
    per-key window sees at most one row per snapshot.
    """
    snapshots = sorted(set(snapshots))
    eligible = df.withColumn("_known_on", pushdown_barrier(known_date)).filter(
        col("_known_on") < snapshots[-1]
    )
    if len(snapshots) == 1:
        return (
            first_per_key(eligible, key_cols, order_by)
            .drop("_known_on")
            .withColumn("snapshot_date", lit(snapshots[0]))
        )

    candidates = first_per_key(
        eligible.withColumn("_from", _next_snapshot_index("_known_on", snapshots)),
        [*key_cols, "_from"],
        order_by,
    )

    # A row is valid from the first snapshot that includes it until the first one with a higher-ranked row.
    higher_ranked_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_index = coalesce(
        F.min("_from").over(higher_ranked_window), lit(len(snapshots) + 1)
    )
    return (
        candidates.withColumn("_held", end_index - col("_from"))
        .filter("_held > 0")
        .withColumn(
            "snapshot_date",
            explode(F.slice(_snapshot_date_array(snapshots), "_from", "_held")),
        )
        .drop("_known_on", "_from", "_held")
    )
