"""Builders for test rows and data directories. Times are given in seconds after ``START``."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Sequence
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from feedtally.sources.tables import SCHEMAS, stream_table

START = dt.datetime(2024, 3, 1)
HOUR, DAY = 3_600, 86_400

_id_counter = itertools.count(1)


def timestamp_at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def format_window_bound(seconds: float) -> str:
    return timestamp_at(seconds).isoformat(" ", "milliseconds")


def millis(seconds: float) -> int:
    return (timestamp_at(seconds) - dt.datetime(1970, 1, 1)) // dt.timedelta(
        milliseconds=1
    )


def envelope(
    op: Any = "c", before: Any = None, after: Any = None, **source: Any
) -> dict:
    """An envelope of ``shop.public.items``; ``source`` adds or replaces members of its source."""
    return {
        "before": before,
        "after": after,
        "source": {"db": "shop", "schema": "public", "table": "items", **source},
        "op": op,
    }


def raw(
    text: str | None, at: float = 0, key: str | None = None, job_id: int = 1
) -> dict:
    """Build a message with arbitrary text as its envelope. IDs increase in creation order."""
    return {
        "message_id": next(_id_counter),
        "job_id": job_id,
        "arrived_at": timestamp_at(at),
        "row_key": key,
        "envelope": text,
    }


def message(
    op: Any = "c",
    at: float = 0,
    key: str | None = None,
    job_id: int = 1,
    **envelope_fields: Any,
) -> dict:
    return raw(json.dumps(envelope(op, **envelope_fields)), at, key, job_id)


def heartbeat(at: float, job_id: int = 1) -> dict:
    return raw('{"ts_ms":1}', at, job_id=job_id)


def message_with_payload(after: str, before: str = "null", op: str = "c") -> dict:
    """Build a message that embeds the ``before`` and ``after`` JSON verbatim."""
    source = json.dumps(envelope()["source"])
    return raw(f'{{"before":{before},"after":{after},"source":{source},"op":"{op}"}}')


def wrap_with_schema(payload: str, columns: Sequence[dict] = ()) -> str:
    """Wrap an envelope's JSON with a schema that declares ``columns`` for its ``after`` image."""
    after = {"field": "after", "type": "struct", "fields": columns}
    schema = {"fields": [{"field": "before", "type": "struct"}, after]}
    return f'{{"schema":{json.dumps(schema)},"payload":{payload}}}'


def topic_record(value: str | None, at: float = 0, **columns: Any) -> dict:
    record_id = next(_id_counter)
    metadata = {
        "topic": "shop.public.items",
        "partition": 0,
        "offset": record_id,
        "delivery_no": 1,
    }
    return {
        "record_id": record_id,
        **metadata,
        "timestamp": timestamp_at(at),
        "key": None,
        "value": value,
        **columns,
    }


def dump_row(key: str | None, row_json: str = "{}", table: str = "items") -> dict:
    metadata = {"db_name": "shop", "schema_name": "public", "table_name": table}
    return {
        "dump_id": next(_id_counter),
        **metadata,
        "row_key": key,
        "row_json": row_json,
        "dumped_at": timestamp_at(-DAY),
    }


def count_row(start: float, duration: int, count: int | None, **columns: Any) -> dict:
    """Build a count table row that is valid by default; ``columns`` overrides its values."""
    return {
        "db_name": "shop",
        "window_start": format_window_bound(start),
        "window_end": format_window_bound(start + duration),
        "insert_count": count,
        "emitted_at": timestamp_at(start + duration).isoformat(" ", "seconds"),
        "sink_type": (
            "minute" if duration < HOUR else "hour" if duration < DAY else "day"
        ),
        **columns,
    }


def capture_job(
    job_id: int,
    db_name: str,
    schemas: Any = None,
    patterns: Any = None,
    zone: str | None = None,
) -> dict:
    include_lists = {"schema_list": schemas, "table_list": patterns}
    return {
        "job_id": job_id,
        "db_name": db_name,
        "slot_name": f"slot_{job_id}",
        **include_lists,
        "host_zone": zone,
    }


def catalog(
    table: str, column_types: dict[str, str], nullable: Sequence[str] = ()
) -> list[dict]:
    metadata = {"schema_name": "public", "table_name": table, "is_key": False}
    return [
        {
            "column_id": next(_id_counter),
            **metadata,
            "column_name": name,
            "data_type": data_type,
            "is_nullable": name in nullable,
        }
        for name, data_type in column_types.items()
    ]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, using TIMESTAMP_NTZ for timestamps to match the input tables."""
    table = pa.table(list(map(list, zip(*rows))), names=column_names)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, files: int = 1, **rows: Sequence[dict]) -> str:
    """Write every input table to ``folder``; tables omitted from ``rows`` are empty."""
    for name in SCHEMAS:
        for part in range(files):
            _add_file(folder, name, rows.get(name, [])[part::files])
    return str(folder)


class LandingFolder:
    """A data directory whose tables receive new files incrementally."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.data_dir = write_tables(folder)

    def deliver(
        self,
        *rows: dict,
        table: str = "change_feed",
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Add one file and return the table as a stream."""
        _add_file(Path(self.data_dir), table, rows)
        return stream_table(self.spark, self.data_dir, table, files_per_batch)


def _add_file(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Write a Parquet file and atomically rename it, so a running stream never reads a partial file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), _arrow_schema(name)), table_dir / "_writing"
    )
    (table_dir / "_writing").rename(table_dir / f"{next(_id_counter):08d}.parquet")


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
