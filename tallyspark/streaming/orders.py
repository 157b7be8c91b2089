"""Streaming channel revenue over arriving order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.sources.orders import channel_key, order_records_quarantine, parse_order_records, valid_orders
from tallyspark.streaming.sources import trigger_args


def channel_totals(orders: DataFrame) -> DataFrame:
    """Running line counts and exact decimal revenue per channel over valid rows."""
    return (valid_orders(parse_order_records(orders)).groupBy(channel_key().alias("channel"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("total")))


def start_channel_revenue(orders: DataFrame, result_path: str, quarantine_path: str, checkpoint: str,
                          trigger: str | None = None) -> list[StreamingQuery]:
    """Keep the channel revenue table current and quarantine rows with bad amounts.

    Header rows never count. Totals are exact decimals in the state store and are
    rounded only when a trigger publishes the complete result as a new version,
    ``batch_id=<n>`` (read the newest with ``latest_version``).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("channel", "n_orders", F.round("total", 2).cast("double").alias("revenue"))
         .write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}"))

    totals = (channel_totals(orders).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{checkpoint}/totals").trigger(**trigger_args(trigger)).start())
    rejected = (order_records_quarantine(orders).writeStream.format("parquet").option("path", quarantine_path)
                .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append")
                .trigger(**trigger_args(trigger)).start())
    return [totals, rejected]
