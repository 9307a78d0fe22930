"""Revenue per order date kept current as order lines arrive.

`stream_line_revenue` reads the delivered order lines themselves. Repeated lines are removed in the
stream's own state, and each batch adds the revenue of its new lines to their days, however old.

`stream_daily_revenue` follows a published fact instead, for which lines were judged already: the
main load's rows, then those appended for late lines. Each published fact folder is read as a file stream, matched to its order
date through the date dimension (a broadcast of a table bounded by the number of
calendar days), and summed per date in the streaming state store. Late lines
update old days whatever their date: there is no watermark, so nothing is
dropped for lateness, and the state holds one row per order date. After every
micro-batch the whole current result is published as a new version of one small
table; restarting with the same state folder resumes from the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_money, parse_whole_int
from ..operators.cleaning import clean_text_columns
from ..operators.joins import sized_broadcast
from ..schemas import WAREHOUSE_SCHEMAS
from ..sources.store import PATH_SEPARATOR, TableStore
from .late_lines import LINE_TEXT, ROLE, line_stream

RESULT = "DailyRevenue"
ADDED, ADDED_SCHEMA = "AddedRevenue", "BatchID bigint, FullDate date, Lines bigint, Revenue decimal(28,2)"
# The lines seen so far lie on disk. Counting them would read each one again before it is written.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def fact_stream(spark: SparkSession, folders: list[str]) -> DataFrame:
    """One stream over the Parquet files of the given fact folders (year partitions inside).

    It stays one source however many folders there are, so a stream that is resumed after
    late lines have added a folder reads the new files only.
    """
    shared = os.path.commonprefix(folders).rpartition("/")[0]
    parts = ",".join(folder[len(shared) + 1 :] for folder in folders)
    return spark.readStream.schema(WAREHOUSE_SCHEMAS["DW_FactSales"]).parquet(f"{shared}/{{{parts}}}/*/*.parquet")


def stream_daily_revenue(spark: SparkSession, store: TableStore, state_dir: str) -> DataFrame:
    """FullDate, TotalTransacciones, TotalVentas over all fact rows, maintained by a stream."""
    folders = store.current()["DW_FactSales"].path.split(PATH_SEPARATOR)
    dates = sized_broadcast(store.table("DW_DimDate").select("DateKey", "FullDate"), store.rows("DW_DimDate"))
    lines = fact_stream(spark, folders).select("DateKey", "SalesAmount").join(dates, "DateKey")
    per_day = lines.groupBy("FullDate").agg(
        F.count(F.lit(1)).alias("TotalTransacciones"), F.sum("SalesAmount").alias("TotalVentas")
    )
    results = TableStore(spark, f"{state_dir}/results")

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        run = results.new_run()
        run.write(RESULT, snapshot.select("FullDate", "TotalTransacciones", F.col("TotalVentas").cast("decimal(28,2)")))
        run.publish()

    query = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not results.has(RESULT):
        return spark.createDataFrame([], "FullDate date, TotalTransacciones bigint, TotalVentas decimal(28,2)")
    return results.table(RESULT).orderBy("FullDate")


def revenue_per_day(lines: DataFrame, w: TableStore) -> DataFrame:
    """Lines and revenue per order date of the `lines` whose order and product `w` holds.

    Lines are added up per product and day before the products are looked up, so a best seller
    has one row per day there.
    """
    orders = w.table("Orders").where(F.col("OrderDate").isNotNull()).select("OrderID", F.col("OrderDate").alias("FullDate"))
    per_product = lines.join(orders, "OrderID").groupBy("FullDate", "ProductID").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(parse_money("TotalPrice")).alias("_revenue")
    )
    known = per_product.join(sized_broadcast(w.table("Products").select("ProductID"), w.rows("Products")), "ProductID", "left_semi")
    return known.groupBy("FullDate").agg(
        F.sum("_lines").alias("Lines"), F.sum("_revenue").cast("decimal(28,2)").alias("Revenue")
    )


def stream_line_revenue(spark: SparkSession, source_dir: str, w: TableStore, state_dir: str) -> DataFrame:
    """FullDate, TotalTransacciones, TotalVentas over the main and the late order lines in `source_dir`.

    A line counts once, however often it is delivered, if its quantity is a whole number above 0,
    its amount is 0 or more, and `w` holds its order and product. Its state, one entry per such
    line, lies on disk. Restarting with the same `state_dir` goes on after the last committed batch.
    """
    results = TableStore(spark, f"{state_dir}/results")

    def add(batch: DataFrame, batch_id: int) -> None:
        if results.has(ADDED) and results.table(ADDED).where(F.col("BatchID") == batch_id).limit(1).count():
            # Published before the stream was stopped; only its state has to be built again.
            batch.write.format("noop").mode("overwrite").save()
            return
        run = results.new_run()
        run.append(ADDED, revenue_per_day(batch, w).select(F.lit(batch_id).cast("bigint").alias("BatchID"), "FullDate", "Lines", "Revenue"))
        run.publish()

    stream = line_stream(spark, source_dir, "order_details", ROLE)
    if stream is not None:
        counted = (parse_whole_int("Quantity") > 0) & (parse_money("TotalPrice") >= 0)
        lines = clean_text_columns(stream.select(LINE_TEXT)).where(counted).dropDuplicates()
        before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        try:
            query = (
                lines.writeStream.foreachBatch(add)
                .option("checkpointLocation", f"{state_dir}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)
        query.awaitTermination()
    added = results.table(ADDED) if results.has(ADDED) else spark.createDataFrame([], ADDED_SCHEMA)
    return added.groupBy("FullDate").agg(
        F.sum("Lines").cast("bigint").alias("TotalTransacciones"), F.sum("Revenue").cast("decimal(28,2)").alias("TotalVentas")
    ).orderBy("FullDate")
