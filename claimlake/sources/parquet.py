"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place loses the old rows as soon as the write begins, and exposes partial
data to readers until it ends. Here every write goes to a new folder, and a small numbered JSON
manifest then lists the folders that make up the table. Readers use the latest manifest, so a job
that fails at any point leaves the previous version intact. No data is moved or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimlake.functions.cells import quoted
from claimlake.runtime import files
from claimlake.runtime.scratch import create_scratch_folder
from claimlake.sources.warehouse import (
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    Draft,
    TableExistsError,
    TableNotFoundError,
)

_PART = "table_part"
_COMPANIONS = "companions"
_REGISTRATIONS = "_registrations"

# Name prefix for streaming tables, which change too often to keep catalog views in sync.
LIVE = "live_"


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec if set, else Zstandard, as Snappy cannot compress random IDs."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``parts`` maps each partition name, such as a month, to a folder inside the table."""

    number: int
    schema: StructType
    parts: Mapping[str, str]
    built_from: Mapping[str, str]

    def as_sql(self, path: str) -> str:
        """Build a standalone Spark SQL query that reads this version. ``path`` is the table's folder."""
        if not self.parts:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in self.schema
            ]
            return f"SELECT {', '.join(null_columns)} WHERE false"
        columns = ", ".join(map(quoted, self.schema.names))
        folders = [quoted(f"{path}/{folder}") for folder in self.parts.values()]
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{folder}" for folder in folders
        )


class ParquetTable:
    """A table stored in one folder, supporting a single writer and concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_change: Callable[["ParquetTable"], object] | None = None,
    ):
        self.spark = spark
        self._on_change = on_change
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._latest_number() > 0

    def version(self) -> Version:
        """Return the current version."""
        number = self._latest_number()
        if number == 0:
            raise TableNotFoundError(self.path)
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        return Version(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["built_from"],
        )

    def built_from(self) -> Mapping[str, str]:
        return self.version().built_from if self.exists() else {}

    def revision(self) -> str:
        return f"{self.path}@{self._latest_number()}"

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes do not affect the result."""
        version = version or self.version()
        folders = [
            folder
            for name, folder in version.parts.items()
            if partitions is None or name in partitions
        ]
        return self._scan(version.schema, folders)

    def draft(self, df: DataFrame, part_by: Column | None = None) -> Draft:
        """Stage ``df`` without publishing it, as a single partition or one per value of ``part_by``."""
        folder = files.unique_name("data")
        location = f"{self.path}/{folder}"
        if part_by is None:
            compressed_writer(df).parquet(location)
            partitions = {folder: folder}
        else:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            compressed_writer(
                df.withColumn(_PART, part_by).hint("rebalance", _PART)
            ).partitionBy(_PART).parquet(location)
            partitions = self._parts_in(folder)
        return Draft(df.schema, lambda: self._scan(df.schema, [folder]), partitions)

    def publish(
        self, draft: Draft, built_from: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's contents with a draft."""
        self._commit(
            Version(
                self._latest_number() + 1, draft.schema, draft.parts, built_from or {}
            )
        )

    def amend(
        self,
        base: Version,
        draft: Draft,
        replacing: Collection[str] = (),
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Commit a draft's partitions on top of ``base``, dropping those in ``replacing``. Fails if ``base`` is stale."""
        retained_partitions = {
            name: folder for name, folder in base.parts.items() if name not in replacing
        }
        self._commit(
            Version(
                base.number + 1,
                base.schema,
                {**retained_partitions, **draft.parts},
                built_from or {},
            )
        )

    def replace(self, df: DataFrame, part_by: Column | None = None) -> None:
        """Create or fully overwrite the table."""
        self.publish(self.draft(df, part_by))

    def create(self, df: DataFrame, *other_dfs: DataFrame) -> None:
        """Create the table from DataFrames with the same schema, written sequentially and committed atomically."""
        self.require_absent()
        partitions = {
            name: folder
            for batch_df in (df, *other_dfs)
            for name, folder in self.draft(batch_df).parts.items()
        }
        self._commit(Version(1, df.schema, partitions, {}))

    def create_empty(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self.require_absent()
        self._commit(Version(1, schema, {}, {}))

    def append(
        self,
        df: DataFrame,
        partition: str | None = None,
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Append rows, matching columns by name. Missing columns are null; unknown columns raise an error.

        Appending again with the same ``partition`` name overwrites it, which makes retries idempotent.
        """
        base = self.version()
        if unknown_columns := set(df.columns) - set(base.schema.names):
            raise ValueError(
                f"{self.name} has no column named {', '.join(sorted(unknown_columns))}"
            )
        draft = self.draft(df.to(base.schema.toNullable()))
        self.amend(
            base, draft.named(partition) if partition else draft, built_from=built_from
        )

    def require_absent(self) -> None:
        if self.exists():
            raise TableExistsError(self.path)

    def companion(self, name: str) -> "ParquetTable":
        """Return an auxiliary table nested in this table's folder, for intermediate data specific to this table."""
        return ParquetTable(self.spark, f"{self.path}/{_COMPANIONS}/{name}")

    def unused_folders(self) -> list[str]:
        """List the folders of earlier versions and unpublished drafts, for a retention job to expire.

        This includes drafts still being written, so expire only folders older than the longest job run.
        """
        in_use = set(self.version().parts.values()) if self.exists() else set()
        partly_used = {folder.split("/")[0] for folder in in_use} - in_use
        data_folders = {
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith("data_")
        } - partly_used
        for folder in partly_used:
            data_folders.update(self._parts_in(folder).values())
        unused = [f"{self.path}/{folder}" for folder in sorted(data_folders - in_use)]
        for name in files.list_folder(self.spark, f"{self.path}/{_COMPANIONS}"):
            unused += self.companion(name).unused_folders()
        return unused

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = [
            name
            for name in files.list_folder(self.spark, f"{self.path}/{folder}")
            if name.startswith(f"{_PART}=")
        ]
        return {
            unquote(name.removeprefix(f"{_PART}=")): f"{folder}/{name}"
            for name in names
        }

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a large file listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit(self, version: Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": version.parts,
            "built_from": version.built_from,
        }
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(manifest)
        )
        if self._on_change:
            self._on_change(self)


@dataclass(frozen=True)
class ParquetWarehouse:
    """Stores each table in ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "ParquetWarehouse":
        """Open the warehouse at ``root`` or, if none is given, an empty one in scratch space for a trial run."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse"))

    def table(self, layer: str, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/{layer}/{name}", partial(self._point_views, layer)
        )

    def register_views(self, prefix: str = "") -> list[str]:
        """Register catalog views named ``<prefix><layer>.<table>`` that track each table's current version.

        Any session sharing the catalog can query them without this package, and any job that publishes
        a table updates its view. Streaming tables are excluded. Returns the views registered so far.
        """
        marker_path = f"{self.root}/{_REGISTRATIONS}/{prefix}views"
        if not files.exists(self.spark, marker_path):
            files.create_text(self.spark, marker_path, "")
        return [
            view
            for layer, table in self.tables()
            for view in self._point_views(layer, table)
        ]

    def _point_views(self, layer: str, table: ParquetTable) -> list[str]:
        if table.name.startswith(LIVE):
            return []
        registrations = files.list_folder(self.spark, f"{self.root}/{_REGISTRATIONS}")
        databases = [
            name.removesuffix("views") + layer
            for name in registrations
            if name.endswith("views")
        ]
        for database in map(quoted, databases):
            query = table.version().as_sql(files.qualify_path(self.spark, table.path))
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
            for command in ("CREATE VIEW IF NOT EXISTS", "ALTER VIEW"):
                self.spark.sql(f"{command} {database}.{quoted(table.name)} AS {query}")
        return [f"{database}.{table.name}" for database in databases]

    def tables(self) -> list[tuple[str, ParquetTable]]:
        """List all published tables as ``(layer, table)`` pairs."""
        return [(layer, table) for layer, table in self._folders() if table.exists()]

    def unused_folders(self) -> list[str]:
        """List the unused folders of all tables, including tables whose drafts were all rejected."""
        return [
            folder for _, table in self._folders() for folder in table.unused_folders()
        ]

    def _folders(self) -> Iterator[tuple[str, ParquetTable]]:
        for layer in (BRONZE, SILVER, GOLD, QUARANTINE):
            for name in files.list_folder(self.spark, f"{self.root}/{layer}"):
                yield layer, self.table(layer, name)
