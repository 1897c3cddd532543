"""Route accepted and rejected rows to one table, partitioned by ``lane``, so that a single pass writes both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def route_to_lanes(
    validated: DataFrame,
    columns: Sequence[Column | str],
    debug_cols: Sequence[str] = (),
) -> DataFrame:
    """Quarantine rows with a non-null ``reason`` and accept the rest.

    All rows include ``columns``. The large ``debug_cols`` are populated only for quarantined rows.
    """
    is_rejected = F.col("reason").isNotNull()
    return validated.select(
        *columns,
        *(F.when(is_rejected, F.col(name)).alias(name) for name in debug_cols),
        "reason",
        F.when(is_rejected, QUARANTINE).otherwise(ACCEPTED).alias("lane"),
    )


def filter_lane(df: DataFrame, lane: str) -> DataFrame:
    return df.filter(F.col("lane") == lane).drop("lane")
