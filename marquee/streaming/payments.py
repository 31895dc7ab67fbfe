"""Daily payment totals per store, maintained as payments stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.time import utc_date
from marquee.schemas import PAYMENT_SCHEMA
from marquee.streaming.changelog import changelog_writer, latest_versions, state_settings


DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("total", T.DecimalType(15, 2)),
        T.StructField("payments", T.LongType()),
    ]
)


def start_daily_store_revenue(
    spark: SparkSession, landing: str, staff: DataFrame, log: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True, partitions: int | None = None,
) -> StreamingQuery:
    """Sum payments per (UTC day, store of the paying staff member) as payments arrive.

    No watermark: a payment arriving after later days have been seen still updates its own
    day.  The state holds one entry per (day, store), bounded by the calendar and the store
    roster rather than by the number of payments.  Payments whose staff is unknown are left out.
    """
    stores = staff.select("staff_id", "store_id")
    payments = (
        spark.readStream.schema(PAYMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    agg = (
        payments.join(stores, "staff_id")
        .groupBy(utc_date("payment_date").alias("day"), "store_id")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments"))
        .select("day", "store_id", F.col("total").cast("decimal(15,2)").alias("total"), "payments")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(log))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_settings(spark, partitions):
        return writer.start()


def read_daily_store_revenue(spark: SparkSession, log: str) -> DataFrame:
    return latest_versions(spark, log, ["day", "store_id"], DAILY_REVENUE_SCHEMA)
