"""Export agreements partitioned by asset type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    substring,
    when,
)

from tenorbook.sources.outputs import OutputFolder

_FOLDER_COLUMN = "asset_folder"
_UNASSIGNED_FOLDER = "unassigned"


def folder_name(asset_type: Column) -> Column:
    """Return a folder name that is unique to the asset type and safe on every file system.

    Plain upper-case types keep their name. Others get a sanitised prefix and a hash of the exact value, so
    ``car`` and a padded ``CAR`` do not collide with ``CAR``, even on case-insensitive file systems.
    """
    prefix = substring(regexp_replace(asset_type, "[^A-Za-z0-9]+", "_"), 1, 40)
    return (
        when(asset_type.isNull() | (asset_type == ""), _UNASSIGNED_FOLDER)
        .when(asset_type.rlike(r"\A[A-Z][A-Z0-9_]{0,39}\z"), asset_type)
        .otherwise(concat_ws("-", prefix, md5(asset_type)))
    )


@dataclass(frozen=True)
class AssetTypeExport:
    """An export with one partition per asset type and one for missing types. Files keep the original asset type."""

    outputs: OutputFolder
    name: str = "by_asset_type"

    def replace(self, agreements: DataFrame, as_csv: bool = False) -> int:
        """Overwrite the export as Parquet, or as CSV for spreadsheets, removing all previous partitions.

        There is no shuffle: each task writes its own rows, so a skewed asset type stays distributed across tasks.
        """
        write = self.outputs.replace_csv if as_csv else self.outputs.replace
        return write(
            self.name,
            agreements.withColumn(_FOLDER_COLUMN, folder_name(col("asset_type"))),
            [_FOLDER_COLUMN],
        )

    def read(self, asset_type: str | None = None) -> DataFrame:
        """Read one asset type's partition, or by default all partitions except the unassigned one."""
        if asset_type is None:
            return self._folders(col(_FOLDER_COLUMN) != _UNASSIGNED_FOLDER)
        return self._folders(col(_FOLDER_COLUMN) == folder_name(lit(asset_type)))

    def kept_aside(self) -> DataFrame:
        """Read the rows whose asset type is null or empty."""
        return self._folders(col(_FOLDER_COLUMN) == _UNASSIGNED_FOLDER)

    def _folders(self, partition_filter: Column) -> DataFrame:
        return (
            self.outputs.read(self.name).filter(partition_filter).drop(_FOLDER_COLUMN)
        )
