"""Rentals and their returns as two streams, kept together per rental.

A rental delivered while its copy was out stays open until a return names it, which may be much later or,
if that stream runs ahead, earlier.  The state holds one small row per such rental; each change of it goes to a
change log, so a rental reported as out is corrected when its return arrives.  The report per copy is an
aggregate over the latest row of each rental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import SCHEMAS
from marquee.streaming.changelog import changelog_writer, latest_versions, state_settings
from marquee.streaming.rentals import rental_stream

OPEN_RENTALS_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("returned", T.TimestampType()),
    ]
)


def start_open_rentals(
    spark: SparkSession, rentals: str, returns: str, log: str, checkpoint: str, files_per_batch: int = 1,
    available_now: bool = True, partitions: int | None = None,
) -> StreamingQuery:
    """Follow the landing folders ``rentals`` and ``returns`` and log every change of a rental delivered open.

    Per rental_id the state keeps its copy (null until the rental arrives) and its latest return (null until one
    does).  Both are maxima, so repeated rows, batch sizes and the order of arrival make no difference, and
    nothing is dropped for lateness.  ``partitions`` is the number of state partitions at the first start.
    """
    opened = rental_stream(spark, rentals, files_per_batch).filter(F.col("return_date").isNull()).select(
        "rental_id", "inventory_id", F.lit(None).cast("timestamp").alias("returned")
    )
    came_back = (
        spark.readStream.schema(SCHEMAS["rental_return"]).option("maxFilesPerTrigger", files_per_batch).parquet(returns)
        .select("rental_id", F.lit(None).cast("long").alias("inventory_id"), F.col("return_date").alias("returned"))
    )
    state = opened.union(came_back).groupBy("rental_id").agg(F.max("inventory_id").alias("inventory_id"), F.max("returned").alias("returned"))
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changelog_writer(log))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_settings(spark, partitions):
        return writer.start()


def read_copies(spark: SparkSession, log: str) -> DataFrame:
    """Every copy with a rental that was delivered open, as far as the stream has come: inventory_id, late_returns
    (such rentals returned since), last_return and still_out (whether one has no return yet)."""
    rentals = latest_versions(spark, log, ["rental_id"], OPEN_RENTALS_SCHEMA).filter("inventory_id IS NOT NULL")
    return rentals.groupBy("inventory_id").agg(
        F.count("returned").alias("late_returns"), F.max("returned").alias("last_return"), F.bool_or(F.col("returned").isNull()).alias("still_out")
    )


def read_late_returns(spark: SparkSession, log: str) -> DataFrame:
    """The copies of ``read_copies`` with at least one late return."""
    return read_copies(spark, log).filter("late_returns > 0")
