"""Run a streaming job indefinitely, over the currently available data, or against a recorded feed."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwarden.session import is_local
from tickwarden.sources.folders import Folder
from tickwarden.sources.scratch import create_temp_dir

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveJob:
    """A streaming job that is ready to start. It resumes from its checkpoint if one exists."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the job with the given Spark trigger. By default, micro-batches run back to back.

        Unless set on the session, no-data micro-batches are disabled, since no output waits for the watermark, and
        local mode uses one state partition per core, since adaptive query execution cannot adjust the count later.
        """
        conf = self.spark.conf
        defaults = {_NO_DATA_BATCHES_KEY: False}
        if is_local(self.spark):
            defaults[_SHUFFLE_PARTITIONS_KEY] = (
                self.spark.sparkContext.defaultParallelism
            )
        with _start_lock:
            unset_keys = [key for key in defaults if conf.get(key, None) is None]
            try:
                for key in unset_keys:
                    conf.set(key, defaults[key])
                return self.writer.trigger(
                    **trigger or {"processingTime": "0 seconds"}
                ).start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def drain(self) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query


class Replay:
    """Replay a recorded feed to a job in numbered deliveries, for example to test an allowed lateness setting."""

    def __init__(self, recorded_events: DataFrame, delivery_col: Column):
        spark = recorded_events.sparkSession
        self._folder = Folder(spark, create_temp_dir(spark, "replay"))
        events_with_delivery = recorded_events.withColumn(
            "delivery", delivery_col.cast("int")
        )
        events_with_delivery.write.partitionBy("delivery").parquet(
            self._folder / "waiting"
        )
        self._folder.make("inbox")
        reader = spark.readStream.schema(recorded_events.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._folder / "inbox")

    def waiting(self) -> list[int]:
        """Return the IDs of the pending, non-empty deliveries in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in self._folder.names("waiting")
            if "=" in name
        )

    def deliver(self, delivery_id: int) -> None:
        """Publish a delivery to the stream with one directory move, so a micro-batch sees all of its files or none."""
        if delivery_id in self.waiting():
            self._folder.move(f"waiting/delivery={delivery_id}", f"inbox/{delivery_id}")

    def play_to(self, job: LiveJob) -> StreamingQuery:
        """Run ``job`` on all pending deliveries, publishing each only after the previous one has been processed."""
        query = job.start()
        try:
            for delivery_id in self.waiting():
                self.deliver(delivery_id)
                query.processAllAvailable()
        finally:
            query.stop()
        return query
