"""Job configuration classes and the TOML config loader.

``${NAME}`` in any string value expands to that environment variable, so credentials can stay out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from feedtally.operators.selection import TableSelection, iana_zones
from feedtally.workspace import new_folder

CONFIG_ENV_VAR = "FEEDTALLY_CONFIG"


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or invalid."""


@dataclass(frozen=True)
class SourceSettings:
    """Settings for the message source.

    Attributes:
        kind: "tables" for the tables in ``data_dir``, "lines" for the text files in ``landing_dir``, "kafka" for the
            topics starting with ``topic_prefix``, or "topics" for those topics in the ``topic_records`` table.
        envelope_form: "bare", or "either" to also accept envelopes with an embedded schema.
        data_dir: also holds any auxiliary tables the job reads, such as ``capture_jobs``, regardless of ``kind``.
        job_id: the capture job ID assigned to lines and topic records.
        files_per_batch: the maximum number of new files per batch, so that a failure reprocesses only one batch.
        options: passed to Spark's text or Kafka source. ``subscribePattern`` also filters stored topics.
    """

    kind: str = "tables"
    data_dir: str | None = None
    landing_dir: str | None = None
    topic_prefix: str | None = None
    job_id: int = 0
    files_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    envelope_form: str = "bare"

    def __post_init__(self) -> None:
        required = {
            "tables": "data_dir",
            "lines": "landing_dir",
            "kafka": "topic_prefix",
            "topics": "topic_prefix",
        }
        if self.kind not in required:
            raise ConfigError(
                f"source kind must be one of {sorted(required)}, not {self.kind!r}"
            )
        if not getattr(self, required[self.kind]):
            raise ConfigError(
                f"a source of kind {self.kind!r} needs {required[self.kind]}"
            )
        if self.envelope_form not in ("bare", "either"):
            raise ConfigError(
                f"envelope_form must be 'bare' or 'either', not {self.envelope_form!r}"
            )


@dataclass(frozen=True)
class JdbcConnection:
    """JDBC connection settings. ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4


@dataclass(frozen=True)
class CountDatabase(JdbcConnection):
    """JDBC settings for the count table. ``columns`` maps job column names to table column names where they differ."""

    table: str = "insert_counts"
    columns: Mapping[str, str] = field(default_factory=dict)
    batch_rows: int = 1_000
    retries: int = 5
    retry_delay_seconds: float = 0.2


@dataclass(frozen=True)
class JobSettings:
    """Settings for a streaming job. Rerunning with the same settings resumes from the checkpoint.

    Attributes:
        folder: the output directory. Must be unique to the job.
        checkpoint: the checkpoint location, inside ``folder`` by default. Retained after the job ends.
        follow: run continuously. Otherwise the job processes the available data, writes finalized results, and stops.
        clock: "arrival" to use message arrival timestamps, or "wall" to use the wall-clock time at ingestion.
        lateness_seconds: the allowed lateness, i.e. how long windows stay open for out-of-order messages.
        trigger_seconds: the micro-batch trigger interval while running continuously or waiting for the wall clock.
        restarts: the maximum number of restarts on failure per run, each delayed by ``restart_delay_seconds``.
        state_partitions: the number of state store partitions, fixed on the job's first run.
        count_type: "int" (the job fails if a count overflows 32 bits) or "bigint".
        utc_offset: an offset such as "+08:00" for showing local times in the count table. Windows stay aligned to UTC.
        host_zone: like ``utc_offset``, but a named zone such as "Europe/Berlin". Local window bounds are ambiguous
            when DST ends, so the count table also gets ``starts_at``, the window start in UTC.
    """

    folder: str
    checkpoint: str | None = None
    follow: bool = False
    clock: str = "arrival"
    lateness_seconds: int = 0
    trigger_seconds: float = 1.0
    restarts: int = 2
    restart_delay_seconds: float = 2.0
    state_partitions: int | None = None
    count_type: str = "int"
    utc_offset: str | None = None
    host_zone: str | None = None

    def __post_init__(self) -> None:
        if self.clock not in ("arrival", "wall"):
            raise ConfigError(f"clock must be 'arrival' or 'wall', not {self.clock!r}")
        if self.count_type not in ("int", "bigint"):
            raise ConfigError(
                f"count_type must be 'int' or 'bigint', not {self.count_type!r}"
            )
        if self.host_zone and (self.utc_offset or self.host_zone not in iana_zones()):
            raise ConfigError(
                f"host_zone must be an IANA zone, and given without utc_offset, not {self.host_zone!r}"
            )
        if self.utc_offset and not re.fullmatch(r"[+-]\d\d:\d\d", self.utc_offset):
            raise ConfigError(
                f"utc_offset must be like '+08:00', not {self.utc_offset!r}"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, **settings: Any) -> JobSettings:
        """Create settings for a job with no prior state, using a new directory in the shared workspace."""
        return cls(new_folder(spark, label), **settings)

    def output_path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.checkpoint or self.output_path('checkpoints')}/{name}"


@dataclass(frozen=True)
class Config:
    """The parsed sections of a config file. Jobs access mandatory sections through :meth:`require`."""

    source: SourceSettings | None = None
    job: JobSettings | None = None
    selection: TableSelection = TableSelection()
    count_database: CountDatabase | None = None
    source_database: JdbcConnection | None = None

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, label: str, **sections: Any
    ) -> Config:
        """Create a config that replays archived tables through a job with no prior state."""
        return cls(
            SourceSettings(data_dir=data_dir),
            JobSettings.fresh(spark, label),
            **sections,
        )

    def require(self, section: str) -> Any:
        if (settings := getattr(self, section)) is None:
            raise ConfigError(
                f"this job needs a settings file with the section [{section}]"
            )
        return settings


_SECTIONS = {
    "source": SourceSettings,
    "job": JobSettings,
    "selection": TableSelection,
    "count_database": CountDatabase,
    "source_database": JdbcConnection,
}


def load_config(path: str | None = None, **variables: str) -> Config:
    """Load the config from ``path`` or ``$FEEDTALLY_CONFIG``. ``variables`` extend or override the environment."""
    path = path or os.environ.get(CONFIG_ENV_VAR)
    if not path:
        return Config()
    try:
        with open(path, "rb") as file:
            sections = _expand_variables(
                tomllib.load(file), {**os.environ, **variables}
            )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read the settings in {path}: {error}") from error
    return Config(
        **{name: _parse_section(name, values) for name, values in sections.items()}
    )


def _parse_section(name: str, values: Mapping[str, Any]) -> Any:
    if name not in _SECTIONS:
        raise ConfigError(f"unknown section [{name}]; there are {', '.join(_SECTIONS)}")
    try:
        return _SECTIONS[name](**values)
    except TypeError as error:
        raise ConfigError(f"in section [{name}]: {error}") from error


def _expand_variables(value: Any, variables: Mapping[str, str]) -> Any:
    def resolve_variable(match: re.Match[str]) -> str:
        if match[1] not in variables:
            raise ConfigError(f"the settings use {match[0]}, which is not set")
        return variables[match[1]]

    if isinstance(value, dict):
        return {key: _expand_variables(item, variables) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(_expand_variables(item, variables) for item in value)
    return (
        re.sub(r"\$\{(\w+)\}", resolve_variable, value)
        if isinstance(value, str)
        else value
    )
