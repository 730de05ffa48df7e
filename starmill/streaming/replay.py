"""Replay stored tables as file streams, for backfills and for testing checkpoint recovery."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter

from starmill.filesystem import Folder
from starmill.runtime import run_concurrently, make_scratch_path
from starmill.sinks.warehouse import Warehouse

# Delivery IDs released before the stream's initial run and before its restart, respectively.
DELIVERIES_BY_RUN = ((0, 1), (2,))


class ReplayedFeed:
    """A table partitioned into deliveries that are moved to a streaming input directory on demand.

    Rows are assigned round-robin, so duplicates and out-of-order changes can land in earlier or later batches.
    Deliveries already staged in `folder` by a previous run are reused.
    """

    def __init__(
        self, df: DataFrame, folder: str, deliveries: int, file_format: str = "parquet"
    ):
        self._table = df
        self._format = file_format
        self._files = Folder(df.sparkSession, folder)
        if not self._files.names("waiting"):
            temp_dir = uuid.uuid4().hex
            deliveries_df = df.withColumn(
                "delivery", pmod(monotonically_increasing_id(), deliveries)
            )
            deliveries_df.write.format(file_format).partitionBy("delivery").save(
                self._files.path(temp_dir)
            )
            self._files.move(temp_dir, "waiting")
        self._files.create_folder("inbox")
        self._files_per_batch = max(
            len(self._files.names("{waiting/delivery=0,inbox/0}/part-*")), 1
        )

    def deliver(self, delivery_ids: Iterable[int]) -> None:
        for delivery_id in delivery_ids:
            for name in self._files.names(f"waiting/delivery={delivery_id}"):
                self._files.move(f"waiting/{name}", f"inbox/{delivery_id}")

    def stream(self) -> DataFrame:
        """Read the input directory as a stream with the table's schema, roughly one delivery per micro-batch."""
        reader = self._table.sparkSession.readStream.format(self._format).schema(
            self._table.schema
        )
        options = {
            "maxFilesPerTrigger": self._files_per_batch,
            "recursiveFileLookup": True,
            "lineSep": "\n",
        }
        return reader.options(**options).load(self._files.path("inbox"))


def replay_into(
    warehouse: Warehouse,
    table: str,
    writer: Callable[..., DataStreamWriter],
    *source_dfs: DataFrame,
    **options: str,
) -> None:
    """Replay `source_dfs` into `table` using `writer`.

    Deliveries are stored next to the stream's checkpoint, so calling this again resumes an interrupted
    replay and is a no-op after a completed one.
    """
    replay(
        partial(writer, warehouse=warehouse),
        *source_dfs,
        folder=f"{warehouse.root}/{table}/replay",
        **options,
    )


def replay(
    make_writer: Callable[..., DataStreamWriter],
    *source_dfs: DataFrame,
    folder: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Replay `source_dfs` through `make_writer`, which receives one stream per DataFrame.

    The first query stops after processing the initial deliveries. A second query then resumes from the
    checkpoint and processes the rest.
    """
    spark = source_dfs[0].sparkSession
    folder = folder or make_scratch_path(spark, "feed")
    make_feed = partial(
        ReplayedFeed,
        deliveries=sum(map(len, DELIVERIES_BY_RUN)),
        file_format=file_format,
    )
    feeds = run_concurrently(
        spark,
        *(partial(make_feed, df, f"{folder}/{i}") for i, df in enumerate(source_dfs)),
    )
    for delivery_ids in DELIVERIES_BY_RUN:
        for feed in feeds:
            feed.deliver(delivery_ids)
        run_until_caught_up(make_writer(*(feed.stream() for feed in feeds)))


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available data, then stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
