"""Streaming ingest of tick-feed frames and analyst responses.

Frames are decoded by exactly the same expressions as the batch backfill
(``operators.ingest``), inside ``foreachBatch`` so a micro-batch that arrived
as a single file can first be spread over all cores.  Each micro-batch is
written into
its own ``load_id=stream-<stream>-<batch>`` folder of the raw table, with overwrite
scoped to that folder.  Spark logs a batch's source offsets before running
it, so after a crash the restarted query replays exactly the unfinished batch
and its write replaces the partial attempt: no frame is lost or repeated even
though trade ids are random and would differ on the replay.

Triggers: ``processing_time`` (the 2-second cadence) for a long-running
ingest, or ``available_now`` to write everything pending and stop.  The
per-trigger file cap bounds the size of each write.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickvault import schemas
from tickvault.operators import ingest
from tickvault.plans import storage
from tickvault.sources.tables import spread
from tickvault.streaming.sources import landed_stream, trade_frame_stream

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "2 seconds"
DEFAULT_MAX_FILES = 100
WRITE_ATTEMPTS = 3


def _retrying(write: Callable[[DataFrame, int], None],
              attempts: int = WRITE_ATTEMPTS) -> Callable[[DataFrame, int], None]:
    """Retry a failed micro-batch write in place; if it keeps failing the
    query stops and a restart replays the batch from its logged offsets."""
    def run(df: DataFrame, batch_id: int) -> None:
        for attempt in range(1, attempts + 1):
            try:
                write(df, batch_id)
                return
            except Exception:
                if attempt == attempts:
                    raise
                log.warning("batch %s write failed (attempt %s); retrying", batch_id, attempt)
                time.sleep(0.5 * attempt)
    return run


def _start(df: DataFrame, write, checkpoint: str, available_now: bool,
           processing_time: str, name: str | None, output_mode: str = "append") -> StreamingQuery:
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(_retrying(write)))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def start_trade_ingest(spark: SparkSession, frames_path: str, table: str, checkpoint: str,
                       available_now: bool = False, processing_time: str = DEFAULT_TRIGGER,
                       max_files_per_trigger: int = DEFAULT_MAX_FILES,
                       trade_id: Column | None = None, now: Column | None = None,
                       before_write: Callable[[int], None] | None = None,
                       name: str | None = None,
                       max_bytes_per_trigger: str | None = None) -> StreamingQuery:
    """Continuously append accepted trades from landed frames to ``table``.

    The raw table is created (empty, with its declared schema) when absent;
    existing rows are kept.  Each micro-batch takes at most
    ``max_files_per_trigger`` files, or ``max_bytes_per_trigger`` bytes when
    given.  ``before_write`` is a hook called with the batch id before each
    write (used to inject failures in tests)."""
    storage.create_table_if_absent(spark, table, schemas.RAW_TRADES)
    frames = trade_frame_stream(spark, frames_path, max_files_per_trigger, max_bytes_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        if before_write is not None:
            before_write(batch_id)
        trades = ingest.decode_trades(spread(df), trade_id=trade_id, now=now)
        storage.append_batch(trades, table, storage.stream_name(spark, checkpoint), batch_id)

    return _start(frames.select("value"), write, checkpoint, available_now, processing_time,
                  name)


def stop_gracefully(query: StreamingQuery) -> None:
    """Write everything that has landed so far, then stop.  A later start on
    the same checkpoint carries on from the next unprocessed file."""
    query.processAllAvailable()
    query.stop()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to write everything pending."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_analyst_ingest(spark: SparkSession, responses_path: str, root: str, checkpoint: str,
                         available_now: bool = False, processing_time: str = DEFAULT_TRIGGER,
                         max_files_per_trigger: int = DEFAULT_MAX_FILES,
                         now: Column | None = None, name: str | None = None) -> StreamingQuery:
    """Append accepted analyst rows to ``root``'s two raw tables as responses land,
    and record rows written per response in ``root/ingest_report``.

    Each micro-batch is decoded once and cached (in executor memory, not the
    driver) for its three writes."""
    storage.create_table_if_absent(spark, f"{root}/raw_price_targets", schemas.RAW_PRICE_TARGETS)
    storage.create_table_if_absent(spark, f"{root}/raw_recommendations",
                                   schemas.RAW_RECOMMENDATIONS)
    responses = landed_stream(spark, responses_path, schemas.ANALYST_RESPONSES,
                              max_files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        load = storage.stream_name(spark, checkpoint), batch_id
        decoded = ingest.analyst_decoded(spread(df)).persist()
        try:
            storage.append_batch(ingest.price_targets_from(decoded, now),
                                f"{root}/raw_price_targets", *load)
            storage.append_batch(ingest.recommendations_from(decoded, now),
                                f"{root}/raw_recommendations", *load)
            storage.append_batch(decoded.select("response_id", "endpoint", "rows_written"),
                                f"{root}/ingest_report", *load)
        finally:
            decoded.unpersist()

    return _start(responses, write, checkpoint, available_now, processing_time, name)
