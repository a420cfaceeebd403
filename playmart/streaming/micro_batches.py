"""Exactly-once writes from a stream into warehouse tables.

On restart, Spark replays the interrupted micro-batch with the same rows. Every table commits the batch number
atomically with its data, so the retry writes only to the tables that the first attempt did not commit to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.schema import TableSpec
from playmart.storage.scratch import scratch_scope
from playmart.storage.table import Progress
from playmart.storage.warehouse import Warehouse

# Recent small writes are compacted once a table, or one of its partitions, has more than this many writes.
WRITES_BEFORE_COMPACTION = 32


@dataclass(frozen=True)
class MicroBatch:
    """The `rows` of one micro-batch, with idempotent writes. A batch writes to each target table at most once."""

    rows: DataFrame
    warehouse: Warehouse
    writer: str
    number: int

    @property
    def progress(self) -> Progress:
        return {self.writer: self.number}

    def is_pending(self, spec: TableSpec) -> bool:
        return self.warehouse[spec].progress(self.writer) < self.number

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        if self.is_pending(spec):
            self.warehouse[spec].append(rows, self.progress)

    def upsert(self, spec: TableSpec, rows: DataFrame) -> None:
        if self.is_pending(spec):
            self.warehouse[spec].upsert(rows, self.progress)

    def has_history(self, spec: TableSpec) -> bool:
        return bool(self.warehouse[spec].partitions())

    def history_beside(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read the existing data in the partitions of `rows`. Other partitions are pruned before file listing."""
        table = self.warehouse[spec]
        return table.read(partitions=table.partitions_of(rows))


@dataclass(frozen=True)
class Stream:
    """A streaming job over `rows` that calls `store` to write each micro-batch to `tables`.

    The checkpoint is stored in the warehouse, so starting a stream with the same name there resumes it. `side_tables`
    are optional targets that batches write to only if they exist or are needed.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    tables: Sequence[TableSpec]
    store: Callable[[MicroBatch], None]
    side_tables: Sequence[TableSpec] = ()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`. Without one, stop when no input is left."""
        for spec in self.tables:
            self.warehouse[spec].create()
        return (
            self.rows.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.location}/streams/{self.name}"
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._store)
            .start()
        )

    def run(self) -> None:
        """Process all available input and block until it is committed."""
        self.start().awaitTermination()

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids and gets a new query id, so progress is tracked per query id.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self.store(
                MicroBatch(
                    rows, self.warehouse, f"stream:{self.name}:{query_id}", batch_id + 1
                )
            )
        for spec in (*self.tables, *self.side_tables):
            self.warehouse[spec].compact(
                above=WRITES_BEFORE_COMPACTION, recent_only=True
            )
