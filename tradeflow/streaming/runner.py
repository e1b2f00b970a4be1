"""Running streaming queries to the end of their input, and storing what their watermarks drop."""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


@dataclass
class StreamReport:
    """What a run of a streaming query did, from its progress events."""

    batches: int = 0
    input_rows: int = 0
    rows_dropped_by_watermark: int = 0
    watermark: str | None = None

    @property
    def watermark_ms(self) -> int | None:
        return event_ms(self.watermark)


def event_ms(text: str | None) -> int | None:
    """Epoch milliseconds of a time in a progress event."""
    if not text:
        return None
    return int(dt.datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)


def report(query: StreamingQuery) -> StreamReport:
    progress = [p for p in query.recentProgress if p]
    out = StreamReport(batches=len(progress))
    for p in progress:
        out.input_rows += int(p.get("numInputRows", 0) or 0)
        for op in p.get("stateOperators", []) or []:
            out.rows_dropped_by_watermark += int(op.get("numRowsDroppedByWatermark", 0) or 0)
        out.watermark = (p.get("eventTime") or {}).get("watermark") or out.watermark
    return out


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamReport:
    """Wait for an ``availableNow`` query to finish its input; raise if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return report(query)


class DroppedRows(StreamingQueryListener):
    """Appends to the table at ``path`` a row for each batch of a query: the rows dropped behind its watermark.

    Rows are stored as the batches end, so a query may run for any time.  Start the query with ``start``::

        query = DroppedRows(spark, "hdfs://shared/dropped").start(bars.writeStream.format("parquet")...)
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.name = spark, path, f"reported-{uuid.uuid4().hex}"
        self.run_id: str | None = None
        self.ended = threading.Event()
        self.failure: Exception | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        self.spark.streams.addListener(self)
        try:
            return writer.queryName(self.name).start()
        except Exception:
            self.spark.streams.removeListener(self)
            raise

    def wait(self, timeout_s: float = 60) -> None:
        """After the query has ended: wait until its last batch is stored."""
        if not self.ended.wait(timeout_s):
            raise TimeoutError(f"the report in {self.path} is not complete")
        self.spark.streams.removeListener(self)
        if self.failure is not None:
            raise self.failure

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = str(event.runId)

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        if batch.name != self.name:
            return
        dropped = sum(op.numRowsDroppedByWatermark for op in batch.stateOperators)
        row = (str(batch.runId), batch.batchId, (batch.eventTime or {}).get("watermark"), dropped)
        try:
            self.spark.createDataFrame([row], "run_id string, batch_id long, watermark string, rows_dropped long") \
                .coalesce(1).write.mode("append").parquet(self.path)
        except Exception as error:  # raised by wait(): a listener's own errors are only logged
            self.failure = self.failure or error

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id:
            self.ended.set()
