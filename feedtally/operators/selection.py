"""Table filters and reporting time zones for capture jobs."""

from __future__ import annotations

import zoneinfo
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally import jvm
from feedtally.operators.envelopes import DEFAULT_SCHEMA
from feedtally.workspace import SizeLimits, total_bytes

# IANA zones that the JVM supports only as short IDs for fixed offsets.
_FIXED_OFFSET_ZONES = frozenset({"EST", "HST", "MST"})


@dataclass(frozen=True)
class TableSelection:
    """A filter by database, schemas, and regexes that must fully match ``schema.table``. ``None`` allows everything."""

    database: str | None = None
    schemas: Sequence[str] | None = (DEFAULT_SCHEMA,)
    tables: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.schemas, str) or isinstance(self.tables, str):
            raise TypeError("schemas and tables must be lists")

    def allows(self, spark: SparkSession) -> Column:
        """Return a predicate that checks whether an event's table is selected."""
        schemas, tables = (
            F.lit(None if names is None else list(names)).cast("array<string>")
            for names in (self.schemas, self.tables)
        )
        is_included = _exclusion_reason(
            schemas, tables, _anchor_patterns(spark, self.tables or ())
        ).isNull()
        return (
            is_included
            if self.database is None
            else (F.col("db_name") == self.database) & is_included
        )


class Fleet:
    """Settings for all capture jobs. Uses a broadcast join if their measured size allows, otherwise a regular join."""

    def __init__(self, capture_jobs: DataFrame) -> None:
        spark = capture_jobs.sparkSession
        distinct_patterns = F.array_distinct(F.flatten(F.collect_set("table_list")))
        summary = capture_jobs.agg(
            distinct_patterns, F.collect_set("host_zone"), total_bytes(capture_jobs)
        )
        patterns, zones, size_bytes = summary.first()
        self._patterns = _anchor_patterns(spark, patterns)
        is_supported_zone = F.col("host_zone").isin(
            _filter_supported_zones(spark, set(zones))
        )
        settings = capture_jobs.select(
            "job_id",
            F.col("db_name").alias("job_db_name"),
            "schema_list",
            "table_list",
            F.when(is_supported_zone, F.col("host_zone")).alias("zone_name"),
        )
        self._settings = (
            F.broadcast(settings)
            if size_bytes <= SizeLimits.of(spark).broadcast_bytes
            else settings
        )

    def with_settings(self, df: DataFrame) -> DataFrame:
        """Join the job settings on ``job_id``. ``zone_name`` defaults to UTC if the job or its zone is unknown."""
        joined = df.join(self._settings, "job_id", "left")
        return joined.withColumn("zone_name", F.coalesce("zone_name", F.lit("UTC")))

    def verdict(self) -> Column:
        """Classify rows joined with their settings as "no_job", "schema_excluded", "table_excluded" or "selected"."""
        exclusion = _exclusion_reason(
            F.col("schema_list"), F.col("table_list"), self._patterns
        )
        return F.coalesce(
            F.when(F.col("job_db_name").isNull(), "no_job"),
            exclusion,
            F.lit("selected"),
        )


def _exclusion_reason(
    schemas: Column, tables: Column, patterns: Mapping[str, str]
) -> Column:
    """Return why a table is excluded, or null. Patterns are literals, so Spark compiles each once rather than per row."""
    name = F.concat("schema_name", F.lit("."), "table_name")
    matches = (
        F.when(F.array_contains(tables, text) & name.rlike(regex), True)
        for text, regex in patterns.items()
    )
    schema_included = F.array_contains(schemas, F.col("schema_name")).eqNullSafe(True)
    table_included = F.coalesce(*matches, F.lit(False))
    schema_reason = F.when(schemas.isNotNull() & ~schema_included, "schema_excluded")
    return schema_reason.when(tables.isNotNull() & ~table_included, "table_excluded")


def _anchor_patterns(
    spark: SparkSession, patterns: Iterable[str | None]
) -> dict[str, str]:
    """Map each valid pattern to an anchored, full-match regex. Invalid patterns would fail the job and are skipped."""
    is_valid_regex = partial(jvm.is_regex, spark)

    def anchor(pattern: str) -> str:
        # A pattern may end inside a \Q quote or a comment, which would consume the closing parenthesis.
        return next(
            filter(
                is_valid_regex,
                (rf"\A(?:{pattern}{terminator})\z" for terminator in ("", r"\E", "\n")),
            )
        )

    return {
        pattern: anchor(pattern)
        for pattern in sorted(filter(None, patterns))
        if is_valid_regex(pattern)
    }


def _filter_supported_zones(spark: SparkSession, zones: set[str | None]) -> list[str]:
    """Return the ``zones`` that are IANA names (unlike ``PST`` or ``+08:00``) and are supported by Spark."""
    return sorted(
        zones & iana_zones() & (jvm.get_time_zone_ids(spark) | _FIXED_OFFSET_ZONES)
    )


@cache
def iana_zones() -> frozenset[str]:
    zones = frozenset(zoneinfo.available_timezones())
    if not zones:
        raise RuntimeError("no time zone database found; install the tzdata package")
    return zones
