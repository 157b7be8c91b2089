"""The clean order table, and price and demand reports over it.

``clean_order_lines`` keeps every exported line once, reads all date and price formats and
attaches the store's current state. Lines that cannot be priced go to a quarantine table in the
same write, so no line is lost between the two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import any_order_date
from tallyspark.functions.numbers import grouped_decimal, plain_decimal
from tallyspark.functions.text import blank_to_null, strip_ws
from tallyspark.operators.forecast import seasonal_forecast
from tallyspark.operators.joins import lookup_join
from tallyspark.operators.once import with_columns_once
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import blank_null as _bn, grouped_decimal as _grouped, plain_decimal as _dec, strip as _st
from tallyspark.plans.sales import _any_date, dedup_order_records, store_lookup_last_wins
from tallyspark.sources.orders import UNKNOWN_CHANNEL
from tallyspark.sources.tables import read_table

CLEAN_COLUMNS = ["order_number", "customer_name", "product_code", "channel", "order_date", "store_id", "state",
                 "category", "quantity", "unit_price", "amount"]


def typed_order_lines(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Every distinct line that is no header: ``CLEAN_COLUMNS``, and the quantity and price as exported
    (``raw_quantity``, ``raw_unit_price``). Lines with an unreadable one have no amount."""
    lines = with_columns_once(dedup_order_records(raw), {
        "_date": any_order_date(), "_quantity": plain_decimal(strip_ws("quantity"), 12, 2),
        "_price": grouped_decimal(strip_ws("unit_price"), 18, 4)})
    text = [blank_to_null(c).alias(c) for c in ("order_number", "customer_name", "product_code", "store_id", "category")]
    typed = lines.select(
        *text, F.coalesce(F.upper(blank_to_null("channel")), F.lit(UNKNOWN_CHANNEL)).alias("channel"),
        F.col("_date").alias("order_date"), F.col("_quantity").alias("quantity"), F.col("_price").alias("unit_price"),
        (F.col("_quantity") * F.col("_price")).alias("amount"),
        F.col("quantity").alias("raw_quantity"), F.col("unit_price").alias("raw_unit_price"))
    current = store_lookup_last_wins(stores).select("store_id", F.upper(blank_to_null("state")).alias("state"))
    return lookup_join(typed, current, "store_id", "left").select(*CLEAN_COLUMNS, "raw_quantity", "raw_unit_price")


def clean_order_lines(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """The typed lines whose quantity and price can be read."""
    return typed_order_lines(raw, stores).where("quantity is not null and unit_price is not null").select(*CLEAN_COLUMNS)


def write_order_tables(raw: DataFrame, stores: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean order table to ``<path>/table=orders`` and the lines without a readable quantity or price to
    ``<path>/table=quarantine``, in one pass, and return both."""
    typed = typed_order_lines(raw, stores)
    readable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    split = typed.withColumn("table", F.when(readable, "orders").otherwise("quarantine"))
    split.write.mode("errorifexists").partitionBy("table").parquet(path)
    stored = typed.sparkSession.read.schema(split.schema).parquet(path)
    return (stored.where("table = 'orders'").select(*CLEAN_COLUMNS),
            stored.where("table = 'quarantine'").drop("table"))


def price_elasticity(clean: DataFrame) -> DataFrame:
    """How strongly units react to price in each category: the slope of log units on log price over the months of
    each product, every product having its own level.

    Months are summed first, so a product has at most one row for each month of the calendar. A price that
    differs by less than one part in 10^12 hasn't changed: that is the rounding of the division."""
    sold = clean.where("order_date is not null and category is not null and product_code is not null and quantity > 0 and unit_price > 0")
    months = (sold.groupBy("category", "product_code", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("quantity").cast("double").alias("units"), F.sum("amount").cast("double").alias("value"))
              .select("category", "product_code", F.log("units").alias("y"), F.log(F.col("value") / F.col("units")).alias("x")))
    product = Window.partitionBy("category", "product_code")
    changed = F.max("x").over(product) - F.min("x").over(product) > 1e-12
    apart = months.select("category", "product_code", (F.col("y") - F.avg("y").over(product)).alias("dy"),
                          F.when(changed, F.col("x") - F.avg("x").over(product)).otherwise(0.0).alias("dx"))
    # first by product: then each distinct product is counted without a second shuffle of all months
    by_product = apart.groupBy("category", "product_code").agg(
        F.count("*").alias("n"), *[F.sum(F.col(a) * F.col(b)).alias(c) for a, b, c in (("dx", "dx", "xx"), ("dx", "dy", "xy"), ("dy", "dy", "yy"))])
    sums = by_product.groupBy("category").agg(F.count("*").alias("n_products"), F.sum("n").alias("n_months"),
                                              *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")])
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.when(F.col("xx") > 0, F.col("xx")))
    free = F.col("n_months") - F.col("n_products") - 1
    left = F.greatest(F.lit(0.0), F.col("yy") - slope * F.col("xy"))
    error = F.when(free > 0, F.sqrt(left / F.when(free > 0, free) / F.when(F.col("xx") > 0, F.col("xx"))))
    return sums.select("category", slope.alias("elasticity"), error.alias("std_error"), "n_products", "n_months")


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """``category``, ``month`` and ``revenue`` of dated lines, up to the last complete month. The month of the latest
    order is complete if that order is from its last three days."""
    dated = clean.where("order_date is not null and category is not null")
    latest = dated.agg(F.max("order_date").alias("latest"))
    month = F.trunc("latest", "month")
    complete = F.when(F.last_day("latest") <= F.date_add("latest", 2), month).otherwise(F.add_months(month, -1))
    months = dated.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(F.sum("amount").cast("double").alias("revenue"))
    return months.join(F.broadcast(latest.select(complete.alias("last_month"))), F.col("month") <= F.col("last_month"))


def revenue_forecast(clean: DataFrame, months: int = 3) -> DataFrame:
    """Each category's revenue in the next ``months`` months: ``forecast`` with a range (``low``, ``high``) that holds
    about four months in five.

    A category's history is one row for each month, however many orders it has, so a task fits it at
    once. Months without orders have no revenue."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        last = pd.Period(rows.last_month.iloc[0], "M")
        at = np.array([(last - pd.Period(m, "M")).n for m in rows.month])
        history = np.zeros(at.max() + 1)
        history[at.max() - at] = rows.revenue
        forecast, spread = seasonal_forecast(history, months)
        ahead = [(last + i + 1).start_time.date() for i in range(months)]
        return pd.DataFrame({"category": rows.category.iloc[0], "month": ahead, "forecast": forecast,
                             "low": np.maximum(0, forecast - 1.2816 * spread), "high": forecast + 1.2816 * spread})

    return (monthly_category_revenue(clean).groupBy("category")
            .applyInPandas(fit, "category string, month date, forecast double, low double, high double"))


# ---------------------------------------------------------------- jobs

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_order_lines(read_table(spark, data_dir, "order_records"), read_table(spark, data_dir, "store_directory"))


def clean_order_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean order table and the quarantine table; returns the clean one."""
    out = output_dir(spark, "clean_order_lines", out_dir)
    return write_order_tables(read_table(spark, data_dir, "order_records"), read_table(spark, data_dir, "store_directory"), out)[0]


def price_elasticity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_elasticity(_clean(spark, data_dir))


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_forecast(_clean(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_CLEAN = f"""
lines AS (SELECT DISTINCT * FROM order_records WHERE coalesce(lower({_st('order_number')}) <> 'ordernumber', true)),
lookup AS (SELECT {_st('store_id')} AS store_id, arg_max({_st('state')}, line_no) AS state FROM store_directory WHERE line_no <> 1 GROUP BY 1),
clean AS (
  SELECT {_bn('order_number')} AS order_number, {_bn('customer_name')} AS customer_name, {_bn('product_code')} AS product_code,
         coalesce(upper({_bn('channel')}), 'UNKNOWN') AS channel, {_any_date(_st('order_date'))} AS order_date,
         {_bn('l.store_id')} AS store_id, upper(nullif(s.state, '')) AS state, {_bn('category')} AS category,
         {_dec('quantity', 12, 2)} AS quantity, {_grouped('unit_price', 18, 4)} AS unit_price, {_dec('quantity', 12, 2)} * {_grouped('unit_price', 18, 4)} AS amount
  FROM lines l LEFT JOIN lookup s ON {_bn('l.store_id')} = s.store_id
  WHERE {_dec('quantity', 12, 2)} IS NOT NULL AND {_grouped('unit_price', 18, 4)} IS NOT NULL
)"""

CLEAN_ORDER_LINES_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

PRICE_ELASTICITY_SQL = f"""WITH {_CLEAN},
months AS (
  SELECT category, product_code, ln(sum(quantity)::DOUBLE) AS y, ln(sum(amount)::DOUBLE / sum(quantity)::DOUBLE) AS x FROM clean
  WHERE order_date IS NOT NULL AND category IS NOT NULL AND product_code IS NOT NULL AND quantity > 0 AND unit_price > 0
  GROUP BY category, product_code, date_trunc('month', order_date)
),
apart AS (
  SELECT category, product_code, y - avg(y) OVER p AS dy, CASE WHEN max(x) OVER p - min(x) OVER p > 1e-12 THEN x - avg(x) OVER p ELSE 0 END AS dx
  FROM months WINDOW p AS (PARTITION BY category, product_code)
),
sums AS (SELECT category, count(DISTINCT product_code) AS k, count(*) AS n, sum(dx * dx) AS xx, sum(dx * dy) AS xy, sum(dy * dy) AS yy FROM apart GROUP BY 1)
SELECT category, CASE WHEN xx > 0 THEN xy / xx END AS elasticity,
       CASE WHEN xx > 0 AND n - k - 1 > 0 THEN sqrt(greatest(0, yy - xy * xy / xx) / (n - k - 1) / xx) END AS std_error,
       k AS n_products, n AS n_months FROM sums"""
