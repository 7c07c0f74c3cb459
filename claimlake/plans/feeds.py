"""Clean each fact feed independently and record the format its timestamps were parsed with.

This shows what declaring a sender's timestamp formats (see ``functions.cells.use_time_formats``)
recovers in each feed. Nothing is merged or validated.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import format_of_time
from claimlake.operators.frames import union_all
from claimlake.plans import cleaning, silver
from claimlake.plans.bronze import ingest_small_files
from claimlake.runtime.session import run_concurrently
from claimlake.sources.catalog import CLAIMS, ENCOUNTERS, TRANSACTIONS, Source
from claimlake.sources.extracts import Extracts
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import SILVER

START_FORMAT = "start_format"


def _with_start_format(df: DataFrame, source: Source) -> DataFrame:
    return df.withColumn(
        START_FORMAT, format_of_time(F.col(source.bronze_name(source.event_time)))
    )


def transaction_feed(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Build the transaction fact with a ``start_format`` column. Supports streaming DataFrames."""
    cleaned = cleaning.clean_transactions(
        _with_start_format(transactions, TRANSACTIONS)
    )
    return silver.conform_to_contract(
        cleaned, silver.TRANSACTIONS_CONTRACT, as_of, START_FORMAT
    )


def write_feeds(
    extracts: Extracts, target: ParquetWarehouse, as_of: datetime
) -> dict[str, DataFrame]:
    """Write the cleaned claims and three encounter feeds to ``feed_<name>`` tables and return them by feed name."""

    def build_encounter_feed(df: DataFrame) -> DataFrame:
        cleaned = cleaning.clean_encounters(_with_start_format(df, ENCOUNTERS))
        return silver.conform_to_contract(
            cleaned, silver.ENCOUNTERS_CONTRACT, as_of, START_FORMAT
        )

    bronze_claims = _with_start_format(extracts.bronze(CLAIMS), CLAIMS)
    claims = silver.add_claim_totals(
        bronze_claims, extracts.bronze(TRANSACTIONS), START_FORMAT
    )
    feeds = {
        "encounters": build_encounter_feed(extracts.bronze(ENCOUNTERS)),
        "encounter_updates": build_encounter_feed(extracts.encounter_updates()),
        "encounter_files": build_encounter_feed(
            ingest_small_files(extracts.encounter_files(), ENCOUNTERS, target)
        ),
        "claims": silver.conform_to_contract(
            claims, silver.CLAIMS_CONTRACT, as_of, START_FORMAT
        ),
    }
    tables = {name: target.table(SILVER, f"feed_{name}") for name in feeds}
    run_concurrently(
        target.spark, lambda name: tables[name].replace(feeds[name]), feeds
    )
    return {name: table.read() for name, table in tables.items()}


def feed_times(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``feed``, ``row_id``, ``start_time``, ``end_time`` and ``start_format`` of every cleaned row."""

    def select_times(name: str, df: DataFrame) -> DataFrame:
        source = {src.name: src for src in (CLAIMS, TRANSACTIONS)}.get(name, ENCOUNTERS)
        start_col, *end_cols = map(source.bronze_name, source.times)
        return df.select(
            F.lit(name).alias("feed"),
            F.col(source.bronze_name(source.key)).alias("row_id"),
            F.col(start_col).alias("start_time"),
            F.coalesce(*end_cols, F.lit(None).cast("timestamp")).alias("end_time"),
            START_FORMAT,
        )

    return union_all(select_times(name, df) for name, df in feeds.items())
