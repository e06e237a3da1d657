"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from tenorbook.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running on a single machine."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenorbook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, under a per-application directory for easy cleanup."""
    app_dir = f"tenorbook-{spark.sparkContext.applicationId}"
    return posixpath.join(shared_folder(spark), app_dir, f"{label}-{uuid.uuid4().hex}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimiser prunes from any query plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint on shared storage. Unlike ``materialise``, it preserves partitions and row order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. Parquet also allows column pruning in later reads and gives
    the optimiser accurate size statistics.
    """
    path = new_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise the DataFrame and count its rows (those matching ``condition``, if given) in the same write."""
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition)
    materialised_df = materialise(rows.observe(observation, count_expr.alias("rows")))
    return materialised_df, observation.get["rows"]
