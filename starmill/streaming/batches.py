"""Exactly-once micro-batch writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from starmill.sinks.increments import KeyedTable, compact_small_writes
from starmill.sinks.warehouse import Warehouse

BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Committing its `notes` to a table marks the batch as applied."""

    number: int
    rows: DataFrame
    warehouse: Warehouse

    @property
    def notes(self) -> dict[str, int]:
        return {"last_batch": self.number}

    def is_in(self, table: str) -> bool:
        return self.warehouse.version(table).notes.get("last_batch", -1) >= self.number

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows unless this batch has already been committed to the table."""
        if not self.is_in(table):
            self.warehouse.append(table, df, self.notes)
            if (self.number + 1) % BATCHES_PER_COMPACTION == 0:
                compact_small_writes(self.warehouse, table)

    def upsert(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert rows unless this batch has already been committed to the table."""
        if not self.is_in(table.name):
            table.upsert(df, self.notes)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. For use with `batch_writer`.

    `dropDuplicates` would shuffle every copy of a row to one task; partial aggregation combines them first.
    In a stream, `current_timestamp` is the batch timestamp, so a row is new if its min and max timestamps match.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(_batch_time) = max(_batch_time) AS _new"))
        .where("_new")
        .drop("_new")
    )


def batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    apply_batch: Callable[[MicroBatch], None],
) -> DataStreamWriter:
    """Build a writer that calls `apply_batch` for each micro-batch not yet committed to `table`.

    After a failure, Spark retries the last batch with the same batch ID. The checkpoint is stored in the
    table's directory so that the table can't be paired with another stream's checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_id, batch_df, warehouse)
        if batch.is_in(table):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            # Cleanup lags by one batch so that readers of the previous version can still access its files.
            warehouse.drop_superseded()
            apply_batch(batch)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/{table}/progress")
