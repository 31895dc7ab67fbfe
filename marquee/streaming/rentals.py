"""Rental streams: de-duplicated ingest into a table, and the live set of copies out.

Both read a landing folder of Parquet deliveries with Structured Streaming, in delivery order,
and keep their progress in a checkpoint folder, so a stopped job resumes where it left off and
a replayed micro-batch neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import RENTAL_SCHEMA
from marquee.streaming.changelog import changelog_writer, latest_versions, state_settings

OPEN_COPIES_SCHEMA = T.StructType(
    [
        T.StructField("inventory_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("rental_date", T.TimestampType()),
    ]
)


def rental_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Rental deliveries in ``landing`` as a stream, oldest file first, with a declared schema."""
    return (
        spark.readStream.schema(RENTAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def start_rental_ingest(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1,
    available_now: bool = True, partitions: int | None = None,
) -> StreamingQuery:
    """Append each rental_id once to the Parquet table ``sink``.

    ``partitions`` sets the number of state partitions on the first start (see
    ``state_settings``); a restart keeps the count stored in the checkpoint.

    Copies of a rental may arrive in different batches or long after the first, and late rows
    are never dropped, so the seen rental_ids are kept in the state store without a watermark
    (one small entry per rental, on disk).  Every batch visits all parts of the state, so a large
    backlog is best read with many ``files_per_batch``.  The file sink commits each batch through its metadata log together with the checkpoint, which
    makes the output exactly-once across restarts.
    """
    stream = rental_stream(spark, landing, files_per_batch).dropDuplicates(["rental_id"])
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_settings(spark, partitions):
        return writer.start(sink)


def read_ingested_rentals(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(RENTAL_SCHEMA).parquet(sink)


def start_open_copies(
    spark: SparkSession, landing: str, log: str, checkpoint: str, files_per_batch: int = 1,
    available_now: bool = True, partitions: int | None = None,
) -> StreamingQuery:
    """Maintain, per copy, the customer and date of its latest open rental.

    Open rentals (null return_date) are aggregated per inventory_id with ``max_by`` on
    (rental_date, rental_id); the aggregate ignores repeated rows and arrival order, so late
    and repeated deliveries give the same answer.  Updated copies go to a change log per batch.
    """
    latest = F.max_by(F.struct("customer_id", "rental_date"), F.struct("rental_date", "rental_id"))
    agg = (
        rental_stream(spark, landing, files_per_batch)
        .filter(F.col("return_date").isNull())
        .groupBy("inventory_id")
        .agg(latest.alias("h"))
        .select("inventory_id", "h.customer_id", "h.rental_date")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(log))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_settings(spark, partitions):
        return writer.start()


def read_open_copies(spark: SparkSession, log: str) -> DataFrame:
    return latest_versions(spark, log, ["inventory_id"], OPEN_COPIES_SCHEMA)
