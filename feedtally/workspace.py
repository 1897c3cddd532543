"""Shared storage for intermediate results, and the size limits used to choose join strategies."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="feedtally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage."""
    return f"{shared_root(spark)}/feedtally/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SizeLimits:
    """How much one task or one broadcast may hold. ``spark.feedtally.<field>`` overrides a field."""

    broadcast_bytes: int = 32 * 1024 * 1024
    slice_rows: int = 25_000
    task_edges: int = 250_000

    @classmethod
    def of(cls, spark: SparkSession) -> SizeLimits:
        overrides = {
            field.name: spark.conf.get(f"spark.feedtally.{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame in shared storage and the statistics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    flagged: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= SizeLimits.of(self.frame.sparkSession).broadcast_bytes

    def narrowed(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> MaterializedFrame:
        """Apply a filter or projection without materializing again. The statistics carry over as upper bounds."""
        return replace(self, frame=transform(self.frame))


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that readers benefit from column pruning."""
    path = new_folder(frame.sparkSession, "staged")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_stats(
    frame: DataFrame | MaterializedFrame, flag: Column | None = None
) -> MaterializedFrame:
    """Materialize ``frame``, counting its rows, its bytes and the rows matching ``flag`` in the same pass."""
    if isinstance(frame, MaterializedFrame):
        return frame
    observation = Observation()
    observed = frame.observe(
        observation,
        F.count("*").alias("rows"),
        total_bytes(frame).alias("size_bytes"),
        F.count_if(F.lit(False) if flag is None else flag).alias("flagged"),
    )
    return MaterializedFrame(materialize(observed), **observation.get)


def total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``frame`` in bytes."""
    return F.coalesce(
        F.sum(
            sum(
                _value_bytes(F.col(field.name), field.dataType)
                for field in frame.schema
            )
        ),
        F.lit(0),
    )


@contextmanager
def computed_once(frame: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache and fully compute ``frame``, yield it with its row count, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame, frame.count()
    finally:
        frame.unpersist()


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return _value_bytes(F.to_json(value), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    return F.lit(8)
