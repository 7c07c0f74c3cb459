"""A delivery landed as Parquet: one ``<table>.parquet`` per source, with every column as a string."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.cells import (
    to_iso_timestamp,
    nullify_missing,
    get_time_formats,
)
from claimlake.runtime.session import run_concurrently
from claimlake.sources.catalog import ENCOUNTERS, SOURCES, Source, string_schema
from claimlake.sources.csv_files import normalize_headers, read_csv
from claimlake.sources.csv_text import read_small_files

_UPDATE_METADATA_SCHEMA = "update_id bigint, received_at timestamp"
_CLINIC_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, content string"
)


@dataclass(frozen=True)
class Extracts:
    """Reads the tables in a folder with explicit schemas to avoid triggering schema inference jobs."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def land(self, delivery_folder: str) -> None:
        """Write a delivery's five CSV sources as new extracts, converting configured time formats to ISO-8601."""

        def land_source(source: Source) -> None:
            df = normalize_headers(
                read_csv(self.spark, f"{delivery_folder}/{source.file_name}")
            )
            source.check_header(df.columns)
            time_columns = [
                name
                for name in source.times
                if name in df.columns and get_time_formats(self.spark)
            ]
            df.withColumns(
                {name: to_iso_timestamp(df[name]) for name in time_columns}
            ).write.parquet(self.path(source.name))

        run_concurrently(self.spark, land_source, SOURCES)

    def land_clinic_files(self, folder: str) -> None:
        """Write the small CSV files under a folder as a new extract."""
        read_small_files(self.spark, folder).write.parquet(self.path("encounter_files"))

    def raw(self, source: Source) -> DataFrame:
        """Read a source exactly as it was delivered."""
        return self.spark.read.schema(string_schema(source.columns)).parquet(
            self.path(source.name)
        )

    def cells(self, source: Source) -> DataFrame:
        """Read a source with its original column names and missing values as null."""
        return nullify_missing(self.raw(source))

    def renamed(self, source: Source) -> DataFrame:
        """Read a source with bronze column names, leaving values unchanged to allow predicate pushdown."""
        return source.rename(self.raw(source))

    def bronze(self, source: Source) -> DataFrame:
        """Read a source in the bronze schema, without the lineage columns."""
        return nullify_missing(self.renamed(source))

    def encounter_updates(self) -> DataFrame:
        """Read updates to individual encounters in the bronze schema, plus ``update_id`` and ``received_at``."""
        schema = ", ".join(
            [
                _UPDATE_METADATA_SCHEMA,
                *(f"`{column}` string" for column in ENCOUNTERS.columns),
            ]
        )
        updates_df = self.spark.read.schema(schema).parquet(
            self.path("encounter_updates")
        )
        return nullify_missing(ENCOUNTERS.rename(updates_df))

    def encounter_files(self) -> DataFrame:
        """Read the small CSV files sent by clinics, one row per file with its full content."""
        return self.spark.read.schema(_CLINIC_FILE_SCHEMA).parquet(
            self.path("encounter_files")
        )
