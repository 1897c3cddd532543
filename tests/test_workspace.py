from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedtally.session import session_conf
from feedtally.workspace import new_folder, shared_root, materialize_with_stats


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with session_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        shared_root(spark)
        with session_conf(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first_path = new_folder(spark, "rows")
            second_path = new_folder(spark, "rows")
    assert first_path != second_path and first_path.startswith(f"{tmp_path}/")


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)


def test_materialized_size_is_checked_against_broadcast_threshold(spark):
    result = materialize_with_stats(
        spark.range(10).withColumn("texts", F.array(F.lit("x" * 1_000))),
        flag=F.col("id") < 3,
    )
    assert (result.rows, result.flagged, result.fits_broadcast) == (10, 3, True)
    with session_conf(spark, {"spark.feedtally.broadcast_bytes": "10000"}):
        assert not result.fits_broadcast


def test_task_retries_do_not_affect_materialized_rows_or_stats(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    result = materialize_with_stats(
        spark.range(1_000).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert (
        result.rows == result.frame.count() == result.frame.distinct().count() == 1_000
    )
