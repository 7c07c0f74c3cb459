"""Streaming table sinks with exactly-once writes.

Each table stores its stream's checkpoint in its own directory, so the two cannot get out of sync:
starting the same job on the same table always resumes from that checkpoint.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.operators.ranking import max_per_key
from claimlake.runtime.session import temporary_settings
from claimlake.sources.parquet import ParquetTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()

_BATCH = "_batch"
_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming query.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the query processes the available
    data and stops, to be restarted by a scheduler. ``state_partitions`` is fixed when the query first
    starts, so size it for future state growth; it defaults to the number of shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


def start_stream(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    table: ParquetTable,
    options: RunOptions,
) -> StreamingQuery:
    """Start or resume a table's streaming query. State is stored in RocksDB unless the session overrides it."""
    spark = table.spark
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _START_LOCK:
        overrides = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if options.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        # A streaming query copies the session config when it starts.
        with temporary_settings(spark, overrides):
            return writer.start(checkpointLocation=f"{table.path}/_progress")


class AppendTable:
    """An append-only sink that writes each micro-batch as a part named after its batch ID.

    Compaction is tiered: every ``fold_every`` parts in one tier are merged into one part in the next.
    Even a stream that runs for years therefore leaves few parts and rewrites each row only a few times.
    """

    def __init__(self, table: ParquetTable, fold_every: int = 32):
        if fold_every < 2:
            raise ValueError(f"fold_every must be at least 2, not {fold_every}")
        self.table, self._fold_every = table, fold_every

    def follow(
        self, df: DataFrame, output_mode: str, options: RunOptions = RunOptions()
    ) -> StreamingQuery:
        """Start or resume a streaming query that writes to this table."""
        self.create_for(df)
        return start_stream(df, output_mode, self.write_batch, self.table, options)

    def create_for(self, df: DataFrame) -> None:
        """Create the table from the schema of ``df`` if it does not exist, so it is readable before data arrives."""
        if not self.table.exists():
            self.table.create_empty(self._as_stored(df, 0).schema)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a committed batch replayed after a crash is not appended again."""
        self.create_for(df)
        if self.holds(batch_id):
            # Force evaluation, since the state store is only updated when the batch's rows are computed.
            df.write.format("noop").mode("overwrite").save()
        else:
            self.table.append(
                self._as_stored(df, batch_id),
                str(batch_id),
                {_LAST_BATCH: str(batch_id)},
            )
        self._fold(batch_id + 1)

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Only the latest is ever replayed, so an earlier ID raises an error."""
        last_batch_id = int(self.table.built_from().get(_LAST_BATCH, -1))
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.table.name} holds batch {last_batch_id} but was given {batch_id}: its progress is lost"
            )
        return batch_id == last_batch_id

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def newest_part(self) -> DataFrame:
        """Read the latest part, which contains the last batch and any batches just compacted with it."""
        version = self.table.version()
        return self.table.read([max(version.parts, key=int)], version)

    def _as_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df

    def _as_folded(self, df: DataFrame) -> DataFrame:
        return df

    def _fold(self, batch_count: int) -> None:
        batches_to_compact = 1
        while batch_count % (batches_to_compact * self._fold_every) == 0:
            batches_to_compact *= self._fold_every
        if batches_to_compact == 1:
            return
        base_version = self.table.version()
        first_batch_id = batch_count - batches_to_compact
        parts = [name for name in base_version.parts if int(name) >= first_batch_id]
        if len(parts) > 1:
            draft = self.table.draft(
                self._as_folded(self.table.read(parts, base_version))
            )
            self.table.amend(
                base_version,
                draft.named(str(first_batch_id)),
                parts,
                base_version.built_from,
            )


class SortedTable(AppendTable):
    """An append-only sink that sorts each file to enable data skipping for filters on the sort columns."""

    def __init__(
        self, table: ParquetTable, sort_columns: tuple[str, ...], fold_every: int = 32
    ):
        super().__init__(table, fold_every)
        self._order = sort_columns

    def _as_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.sortWithinPartitions(*self._order)

    def _as_folded(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._order)


class UpsertTable(AppendTable):
    """A merge-on-read sink that upserts each micro-batch, exposing one current row per key.

    Randomly distributed keys touch every file, so copy-on-write would rewrite the whole table for each
    batch. Instead, each batch writes only its changed rows, reads select the latest row per key, and
    compaction drops superseded rows.
    """

    def __init__(
        self, table: ParquetTable, keys: tuple[str, ...], fold_every: int = 32
    ):
        super().__init__(table, fold_every)
        self._keys = keys

    def read(self) -> DataFrame:
        version = self.table.version()
        df = self.table.read(version=version)
        return (self._as_folded(df) if len(version.parts) > 1 else df).drop(_BATCH)

    def _as_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))

    def _as_folded(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop(_BATCH, *self._keys).columns
        return max_per_key(df, self._keys, [_BATCH, *value_columns]).select(df.columns)
