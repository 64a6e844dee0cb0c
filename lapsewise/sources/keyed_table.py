"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, StructField, StructType

from lapsewise.frames import empty_table
from lapsewise.functions.sql import quoted
from lapsewise.sources.files import FileSystem, read_json, write_json

MAX_PENDING_CHANGES = 16

_VERSION_DIR_PATTERN = re.compile(r"(\d{8})-(full|change)")
_FINISHED, _KEYS = "_FINISHED", "_keys.json"


class KeyedTable:
    """A directory of numbered Parquet versions: a full snapshot followed by change sets.

    An upsert writes only the changed rows, and a read drops superseded rows with a single anti-join. A
    version is committed once its marker file exists, so an interrupted write leaves the table unchanged.
    Assumes a single writer. Versions older than the latest snapshot are ignored but never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        self._files = FileSystem(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at `path`, or return None if `path` is not a keyed table."""
        is_keyed_table = FileSystem(spark, path).is_file(f"{path}/{_KEYS}")
        return (
            cls(spark, path, read_json(spark, f"{path}/{_KEYS}"))
            if is_keyed_table
            else None
        )

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        version_paths = [f"{self.path}/{name}" for name in self._live_versions()]
        if not version_paths and self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if not version_paths:
            return empty_table(self.spark, self._schema)
        schema = self._stored_schema(version_paths[0])
        snapshot_df = self.spark.read.schema(schema).parquet(version_paths[0])
        if len(version_paths) == 1:
            return snapshot_df

        reader = self.spark.read.schema(
            StructType([*schema, StructField("_deleted", BooleanType())])
        )
        versioned_dfs = [
            reader.parquet(path).selectExpr("*", f"{version} AS _version")
            for version, path in enumerate(version_paths[1:], start=1)
        ]
        changes_df = reduce(DataFrame.union, versioned_dfs)
        rows = (
            snapshot_df.selectExpr("*", "false AS _deleted", "0 AS _version")
            .union(changes_df)
            .filter("NOT _deleted")
        )
        key_condition = " AND ".join(
            f"stored.{quoted(key)} = later.{quoted(key)}" for key in self.keys
        )
        is_superseded = expr(f"{key_condition} AND later._version > stored._version")
        current_df = rows.alias("stored").join(
            changes_df.alias("later"), is_superseded, "left_anti"
        )
        return current_df.drop("_deleted", "_version")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Duplicate and null keys are allowed."""
        if not self.exists():
            write_json(self.spark, f"{self.path}/{_KEYS}", self.keys)
        self._write(rows, "full")
        self._schema = rows.schema

    def create_if_absent(self, rows: Callable[[], DataFrame]) -> None:
        """Initialize the table with the result of `rows()` unless it already exists."""
        if not self.exists():
            self.replace(rows())

    def upsert(self, rows: DataFrame, delete_where: str = "false") -> None:
        """Upsert `rows`, replacing all stored rows with the same key. Keys in `rows` must be unique and non-null.

        A row matching `delete_where` is a tombstone: it deletes its key and is not inserted.
        """
        versions = self._live_versions()
        if not versions:
            self.replace(rows.filter(f"({delete_where}) IS NOT TRUE"))
            return
        schema = self._stored_schema(f"{self.path}/{versions[0]}")
        cast_exprs = [
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) {quoted(f.name)}"
            for f in schema
        ]
        self._write(
            rows.selectExpr(*cast_exprs, f"({delete_where}) IS TRUE AS _deleted"),
            "change",
        )
        if len(versions) >= MAX_PENDING_CHANGES:
            self.replace(self.read())

    def _stored_schema(self, snapshot_path: str) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(snapshot_path).schema
        return self._schema

    def _started_versions(self) -> list[re.Match]:
        return [
            match
            for match in map(
                _VERSION_DIR_PATTERN.fullmatch, self._files.names(self.path)
            )
            if match
        ]

    def _live_versions(self) -> list[str]:
        """Return the latest committed snapshot and the committed change sets after it, oldest first."""
        live_versions = []
        for version in reversed(self._started_versions()):
            if self._files.exists(f"{self.path}/{version[0]}/{_FINISHED}"):
                live_versions.append(version[0])
                if version[2] == "full":
                    break
        return live_versions[::-1]

    def _write(self, rows: DataFrame, kind: str) -> None:
        next_version = 1 + max(
            (int(version[1]) for version in self._started_versions()), default=0
        )
        version_dir = f"{self.path}/{next_version:08d}-{kind}"
        rows.write.parquet(version_dir, compression="snappy")
        self._files.create(f"{version_dir}/{_FINISHED}")
