"""Versioned job outputs that are overwritten or merged atomically.

Spark writes every change to a new folder, and a small JSON commit file then lists the folders that
make up the output::

    cube/output_version=000001-5f0c2a9e/year=2020/month=7/part-*.parquet
    cube/output_version=000002-b81d44c0/year=2020/month=7/part-*.parquet
    cube/_commits/000002.json

The version is also a partition column, so Spark discovers and prunes all folders as one table.
A job that stops before committing leaves the previous version readable. Nothing is deleted here:
``superseded`` lists what a retention policy may remove. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridrisk.functions.sql import matches_any_key
from gridrisk.session import create_local_df
from gridrisk.sources import files

log = logging.getLogger(__name__)

VERSION_COLUMN = "output_version"

# Partition layouts: each maps a partition column to the SQL expression that computes it.
PARTITION_BY_YEAR = {"year": "year(date)"}
PARTITION_BY_MONTH = {"year": "year(date)", "month": "month(date)"}
PARTITION_BY_DAY = {"day": "date"}


class VersionedOutput:
    """A versioned set of files in any format. The last published version is current."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.name = name
        self.path = files.join(folder, name)
        self._state = {"version": 0, "folders": [], "properties": {}}
        if commit_files := files.matching(spark, self.path, "_commits/*.json"):
            latest_commit = max(commit_files, key=lambda path: (len(path), path))
            self._state = json.loads(
                files.read_text(spark, files.join(self.path, latest_commit))
            )

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata committed together with the data, such as summaries and progress."""
        return self._state["properties"]

    @property
    def newest(self) -> str:
        """The ``VERSION_COLUMN`` value of the most recently written rows."""
        return self._folders[-1].removeprefix(f"{VERSION_COLUMN}=")

    @property
    def folder(self) -> str:
        """The current data folder. Only valid if the last write was a full overwrite."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        (folder,) = self._folders
        return files.join(self.path, folder)

    def publish(self, write: Callable[[str], Any], **properties) -> str:
        """Call ``write`` on a new folder, commit it as the current version and return its path."""
        folder = self._new_folder()
        write(files.join(self.path, folder))
        self._commit(folders=[folder], properties=properties)
        return self.folder

    def note(self, **properties) -> None:
        """Commit property updates without changing the data."""
        self._commit(properties={**self.properties, **properties})

    def superseded(self) -> list[str]:
        """List the folders of replaced versions and aborted writes, which hold no current data."""
        active_folders = {folder.partition("/")[0] for folder in self._folders}
        all_folders = files.matching(self.spark, self.path, f"{VERSION_COLUMN}=*")
        return [
            files.join(self.path, folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    @property
    def _folders(self) -> list[str]:
        return self._state["folders"]

    def _new_folder(self) -> str:
        return (
            f"{VERSION_COLUMN}={self._state['version'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        )

    def _commit(self, **changes) -> None:
        version = self._state["version"] + 1
        commit_json = json.dumps(
            {**self._state, **changes, "version": version}, default=str, indent=1
        )
        files.create_text_file(
            self.spark,
            files.join(self.path, f"_commits/{version:06d}.json"),
            commit_json,
        )
        self._state = json.loads(commit_json)


class Table(VersionedOutput):
    """A Parquet output with optional partitions that can be read or overwritten individually.

    ``schema`` declares the columns; if omitted, the schema of the written DataFrame is used.
    Rows are shuffled by partition column unless ``in_place`` is set, which suits tables with very
    few partitions.
    """

    in_place = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | None = None,
        layout: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, name)
        self.schema = schema
        self.layout = dict(layout or self._state.get("layout", {}))
        self.sort_by = tuple(sort_by)

    def scan(self) -> DataFrame:
        """Read the current rows with their partition columns, so filters and joins can prune."""
        if self._folders:
            return self._load(StructType.fromJson(self._state["schema"]), self._folders)
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._as_stored(create_local_df(self.spark, [], self.schema))

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the current rows, optionally only from partitions like ``[(2020,), (2021, 7)]``."""
        df = self.scan()
        if partitions is not None:
            df = df.filter(matches_any_key(list(self.layout), partitions))
        return df.drop(*self.layout, VERSION_COLUMN)

    def write(
        self, rows: DataFrame, summary: Mapping[str, str] | None = None, **properties
    ) -> "Table":
        """Overwrite the table.

        ``summary`` maps metric names to SQL aggregates. They are computed from the written files,
        logged and stored in the ``summary`` property.
        """
        return self._change(rows, summary, properties, lambda _: [])

    def write_in_parts(self, parts: Sequence[DataFrame], **properties) -> "Table":
        """Overwrite the table with one write per part and a single commit.

        The parts must not share any partition.
        """
        *leading_dfs, last_df = parts
        folders = [self._new_folder() for _ in leading_dfs]
        for df, folder in zip(leading_dfs, folders):
            self._save(self._as_stored(df), files.join(self.path, folder))
        return self._change(last_df, None, properties, lambda _: folders)

    def append(self, rows: DataFrame, **properties) -> "Table":
        """Append rows to the table."""
        return self._change(
            rows, None, self.properties | properties, lambda _: self._folders
        )

    def replace_partitions(
        self, rows: DataFrame, summary: Mapping[str, str] | None = None, **properties
    ) -> "Table":
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""

        def get_unchanged_folders(new_folder: str) -> list[str]:
            overwritten = set(map(_partition_path, self._leaves([new_folder])))
            return [
                folder
                for folder in self._leaves(self._folders)
                if _partition_path(folder) not in overwritten
            ]

        return self._change(
            rows, summary, self.properties | properties, get_unchanged_folders
        )

    def _change(
        self,
        rows: DataFrame,
        summary: Mapping | None,
        properties: dict,
        get_retained_folders: Callable,
    ) -> "Table":
        """Write a new folder and commit it, listed after those from ``get_retained_folders``."""
        rows = self._as_stored(rows)
        new_folder = self._new_folder()
        self._save(rows, files.join(self.path, new_folder))
        if summary:
            written_df = self.spark.read.schema(rows.schema).parquet(
                files.join(self.path, new_folder)
            )
            metrics = dict(
                zip(summary, written_df.selectExpr(*summary.values()).first())
            )
            log.info(
                "%s: %s", self.name, ", ".join(f"{k} {v}" for k, v in metrics.items())
            )
            properties = properties | {"summary": metrics}
        metadata = {"schema": rows.schema.jsonValue(), "layout": self.layout}
        self._commit(
            folders=[*get_retained_folders(new_folder), new_folder],
            properties=properties,
            **metadata,
        )
        return self

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        rows = rows if self.schema is None else rows.to(self.schema)
        return rows.selectExpr(
            "*", *(f"{sql} AS {column}" for column, sql in self.layout.items())
        )

    def _load(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if self.layout:
            reader = reader.schema(schema.add(VERSION_COLUMN, "string")).option(
                "basePath", self.path
            )
        return reader.parquet(*(files.join(self.path, folder) for folder in folders))

    def _save(self, rows: DataFrame, path: str) -> None:
        if self.layout and not self.in_place:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            rows = rows.hint("rebalance", *self.layout)
        if self.layout or self.sort_by:
            rows = rows.sortWithinPartitions(*self.layout, *self.sort_by)
        rows.write.parquet(path, partitionBy=list(self.layout), compression="zstd")

    def _leaves(self, folders: Iterable[str]) -> list[str]:
        """Expand version folders into their leaf partition folders."""
        pattern = "/".join(f"{column}=*" for column in self.layout)
        leaf_folders = []
        for folder in folders:
            if _partition_path(folder) or not self.layout:
                leaf_folders.append(folder)
            else:
                leaf_folders += files.matching(
                    self.spark, self.path, f"{folder}/{pattern}"
                )
        return leaf_folders


def _partition_path(folder: str) -> str:
    """Return a folder's path without the version prefix, such as ``year=2020/month=7``."""
    return folder.partition("/")[2]
