"""Spark session setup with defaults tuned for this library."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs repeat the same plans, and the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    The default settings only affect performance; the library gives the same results on any other session.
    """
    builder = SparkSession.builder.appName("tenorbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Apply settings within a ``with`` block. Values already set on the session are kept unless ``override`` is true."""
    current_settings = {key: spark.conf.get(key, None) for key in settings}
    settings_to_restore = {
        key: value
        for key, value in current_settings.items()
        if override or value is None
    }
    for key in settings_to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in settings_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
