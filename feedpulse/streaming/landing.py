"""Structured Streaming over landing folders of Parquet files.

Each micro-batch runs the batch ingestion unchanged, so a stream that has caught
up holds exactly what one batch run over the same files would. Exactly-once
rests on two things: the stream checkpoint records which files were read, and
the ingestion appends only capture ids the target table does not hold yet. A
micro-batch replayed after a failure therefore appends nothing it already wrote,
and a file landed twice adds nothing the second time. No lateness cut-off
applies: a capture is ingested whenever its file lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedpulse import schemas
from feedpulse.plans import ingest
from feedpulse.plans.storage import TableStore


def _landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, each_batch, checkpoint: str, name: str,
         available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_posts_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                        checkpoint: str, watched: DataFrame,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Ingest listing files as they land in ``landing_dir`` into ``store``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """
    store.ensure("raw_posts", "rejected_posts", "rejected_payloads")
    stream = _landing_stream(spark, landing_dir, schemas.LISTING_PAYLOADS, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_posts(store, batch, watched)

    return _run(stream, each_batch, checkpoint, "ingest_posts", available_now, processing_time)


def ingest_headlines_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                            checkpoint: str, site_rules: DataFrame,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Extract headlines from page files as they land in ``landing_dir`` into ``store``."""
    store.ensure("headlines", "invalid_rules")
    stream = _landing_stream(spark, landing_dir, schemas.PAGE_CAPTURES, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_headlines(store, batch, site_rules)

    return _run(stream, each_batch, checkpoint, "ingest_headlines", available_now,
                processing_time)
