"""Streaming jobs that share their cleaning and aggregation functions with the batch jobs.

Billing rows can arrive months late and must not be dropped, so no watermarks are used. Aggregation
state grows with the number of keys and is partitioned across the cluster like a table.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.functions.money import total
from claimlake.functions.times import utc_date
from claimlake.plans import cleaning
from claimlake.plans.bronze import add_lineage
from claimlake.plans.feeds import transaction_feed
from claimlake.plans.layer import add_run_timestamp, run_timestamp_field
from claimlake.plans.silver import transactions_fact
from claimlake.sources.catalog import CLAIMS, ENCOUNTERS, SOURCES, TRANSACTIONS, Source
from claimlake.sources.parquet import LIVE, ParquetWarehouse
from claimlake.sources.warehouse import BRONZE, GOLD, QUARANTINE, SILVER
from claimlake.streaming.arrivals import (
    Inbox,
    deduplicate_stream,
    read_arrivals,
    watch_csv,
)
from claimlake.streaming.matching import StayMatcher
from claimlake.streaming.sinks import AppendTable, RunOptions, UpsertTable, start_stream


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


class LiveTables:
    """The warehouse tables maintained by streaming jobs."""

    def __init__(self, warehouse: ParquetWarehouse):
        self._warehouse = warehouse
        table = warehouse.table
        self.transactions = AppendTable(table(SILVER, f"{LIVE}claims_transactions"))
        self.unusable_transactions = AppendTable(
            table(QUARANTINE, f"{LIVE}claims_transactions")
        )
        self.transaction_feed = AppendTable(table(SILVER, f"{LIVE}transaction_feed"))
        self.claims_in_stays = AppendTable(table(SILVER, f"{LIVE}claims_in_stays"))
        self.claim_totals = UpsertTable(
            table(SILVER, f"{LIVE}claim_totals"), ("claim_id",)
        )
        self.latest_payers = UpsertTable(
            table(SILVER, f"{LIVE}latest_payers"), ("patient_id",)
        )
        self.payer_days = UpsertTable(
            table(GOLD, f"{LIVE}payer_daily_totals"), ("service_day", "payer_id")
        )

    def bronze(self, source: Source) -> AppendTable:
        return AppendTable(self._warehouse.table(BRONZE, f"{LIVE}{source.name}"))

    def all(self) -> list[AppendTable]:
        """Return every live table, including those whose stream has never been started."""
        return [
            *map(self.bronze, SOURCES),
            *(attr for attr in vars(self).values() if isinstance(attr, AppendTable)),
        ]


class LiveJobs(LiveTables):
    """The live tables, with methods to start or resume the job that writes each one."""

    def __init__(
        self,
        inbox: Inbox,
        warehouse: ParquetWarehouse,
        as_of: datetime,
        options: RunOptions = RunOptions(),
    ):
        super().__init__(warehouse)
        self._inbox = inbox
        self._as_of = as_of
        self._options = options

    def start_bronze(self, source: Source) -> list[StreamingQuery]:
        """Append the raw rows of each new source file to bronze, adding lineage columns."""
        bronze = self.bronze(source)
        bronze_df = self._with_lineage(self._arrivals(source))
        if self._inbox.file_format != "csv":
            return [bronze.follow(bronze_df, "append", self._options)]
        paths_df, read_files = watch_csv(self._warehouse.spark, self._inbox, source)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            bronze.write_batch(self._with_lineage(read_files(batch_df)), batch_id)

        bronze.create_for(bronze_df)
        return [
            start_stream(paths_df, "append", write_batch, bronze.table, self._options)
        ]

    def start_transactions(self) -> list[StreamingQuery]:
        """Clean transactions, drop duplicates however late they arrive, and quarantine invalid rows."""
        raw_df = self._arrivals(TRANSACTIONS)
        # Duplicates can arrive in a later run, so exclude the run timestamp when deduplicating.
        fact_df = transactions_fact(raw_df, self._as_of).drop(
            run_timestamp_field(SILVER).name
        )
        clean_df = add_run_timestamp(deduplicate_stream(fact_df), SILVER, self._as_of)
        invalid_df = raw_df.withColumn(
            "reason", cleaning.drop_reason(TRANSACTIONS)
        ).dropna(subset="reason")
        return [
            self.transactions.follow(clean_df, "update", self._options),
            self.unusable_transactions.follow(invalid_df, "append", self._options),
        ]

    def start_transaction_feed(self) -> list[StreamingQuery]:
        """Clean incoming transactions without deduplicating, and record each one's timestamp format."""
        feed_df = transaction_feed(self._arrivals(TRANSACTIONS), self._as_of)
        return [self.transaction_feed.follow(feed_df, "append", self._options)]

    def start_claim_totals(self) -> list[StreamingQuery]:
        """Upsert the billed, paid and outstanding totals for each claim."""
        totals_df = cleaning.claim_totals(self._arrivals(TRANSACTIONS))
        return [self.claim_totals.follow(totals_df, "update", self._options)]

    def start_latest_payers(self, payers_df: DataFrame) -> list[StreamingQuery]:
        """Upsert each patient's latest payer, looking up its name in ``payers_df`` (bronze schema)."""
        names_df = payers_df.groupBy("payer_id").agg(
            F.min("payer_name").alias("payer_name")
        )
        latest_df = cleaning.latest_encounters(self._arrivals(ENCOUNTERS)).join(
            names_df, "payer_id", "left"
        )
        payer_name = cleaning.fill_null("payer_name", cleaning.SELF_PAY)
        latest_payers_df = latest_df.select(
            "patient_id", "encounter_id", "payer_id", payer_name
        )
        return [self.latest_payers.follow(latest_payers_df, "update", self._options)]

    def start_payer_days(self) -> list[StreamingQuery]:
        """Upsert daily cost and coverage totals per payer. A late encounter updates its own service day."""
        service_day = utc_date(F.col("encounter_date")).alias("service_day")
        totals_df = (
            cleaning.clean_encounters(self._arrivals(ENCOUNTERS))
            .groupBy(service_day, cleaning.fill_null("payer_id", cleaning.UNASSIGNED))
            .agg(
                F.count("*").alias("encounter_count"),
                *(total(name).alias(name) for name in ENCOUNTERS.amounts),
            )
        )
        return [self.payer_days.follow(totals_df, "update", self._options)]

    def start_claims_in_stays(self) -> list[StreamingQuery]:
        """Match claims to the completed stays during which they start, regardless of arrival order."""
        claims_df = cleaning.clean_claims(self._arrivals(CLAIMS))
        encounters_df = cleaning.clean_encounters(self._arrivals(ENCOUNTERS))
        return [
            StayMatcher(self.claims_in_stays).follow(
                claims_df, encounters_df, self._options
            )
        ]

    def _with_lineage(self, raw_df: DataFrame) -> DataFrame:
        renamed_df = raw_df.withColumnRenamed("source_file", "_file")
        return add_lineage(renamed_df, F.col("_file"), self._as_of).drop("_file")

    def _arrivals(self, source: Source) -> DataFrame:
        return read_arrivals(self._warehouse.spark, self._inbox, source)
