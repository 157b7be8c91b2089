"""How customers come back: when they order again, and what they buy next.

Both reports reduce the orders to one row for each customer and day (and category) before anything
else, so repeated lines and large orders cost nothing further on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import any_order_date
from tallyspark.functions.text import blank_to_null
from tallyspark.operators.joins import lookup_join
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import blank_null as _bn, strip as _st
from tallyspark.plans.sales import ORDER_ROWS_SQL, _any_date
from tallyspark.sinks.reports import write_table
from tallyspark.sources.orders import drop_order_headers
from tallyspark.sources.tables import read_table


def order_days(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``customer``, ``day`` and stripped ``columns`` of the lines that have all of them."""
    rows = drop_order_headers(raw).select(blank_to_null("customer_name").alias("customer"), any_order_date().alias("day"),
                                          *[blank_to_null(c).alias(c) for c in columns])
    return rows.dropna().distinct()


def reorder_survival(raw: DataFrame) -> DataFrame:
    """Share of new customers who still wait with their second order, by days since the first.

    Customers who haven't reordered count as waiting up to the latest order date of all. The product-limit
    estimate runs over one row for each number of days, which the calendar bounds."""
    days = order_days(raw)
    dates = F.array_sort(F.collect_set("day"))
    first_two = days.groupBy("customer").agg(dates.alias("days")).select(F.get("days", 0).alias("first"), F.get("days", 1).alias("second"))
    latest = F.broadcast(days.agg(F.max("day").alias("latest")))
    waited = (first_two.crossJoin(latest).groupBy(F.datediff(F.coalesce("second", "latest"), "first").alias("days"))
              .agg(F.count("*").alias("n"), F.count("second").alias("n_reordered")))
    at_risk = waited.withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("days"))))
    still = F.product(1 - F.col("n_reordered") / F.col("n_at_risk")).over(Window.orderBy("days"))
    return at_risk.where("n_reordered > 0").select("days", "n_at_risk", "n_reordered", still.alias("share_waiting"))


def next_purchase_sequences(raw: DataFrame, out: str, share: float = 0.01) -> DataFrame:
    """Categories that at least ``share`` of all customers (and two) buy one after another, on ever later days.

    Sequences grow by one category at a time. Of every customer who follows a sequence only the earliest
    day on which it can end is kept: whoever can go on from any later day can go on from that one. A
    sequence that too few follow is dropped with all its continuations. Each length is written
    below ``out``."""
    spark = raw.sparkSession
    bought = write_table(order_days(raw, "category").groupBy("customer", "category").agg(F.array_sort(F.collect_set("day")).alias("days")),
                         f"{out}/bought")
    least = max(2, share * bought.agg(F.count_distinct("customer")).first()[0])
    empty = F.array().cast("array<string>")
    followed = bought.select("customer").distinct().select("customer", empty.alias("sequence"), F.lit(None).cast("date").alias("day"))
    found: DataFrame | None = None
    length = 0
    while True:
        length += 1
        later = F.array_min(F.filter("days", lambda d: F.coalesce(d > F.col("day"), F.lit(True))))
        longer = (followed.join(bought, "customer")
                  .select("customer", F.array_append("sequence", F.col("category")).alias("sequence"), later.alias("day")).where("day is not null"))
        counted = write_table(longer.groupBy("sequence").agg(F.count("*").alias("n_customers")).where(F.col("n_customers") >= least),
                              f"{out}/length={length}")
        if counted.isEmpty():
            break
        followed = write_table(lookup_join(longer, counted.select("sequence"), "sequence", "left_semi"), f"{out}/followed={length}")
        if found is not None:
            shorter = found.select(F.col("sequence").alias("begins"), F.col("n_customers").alias("n_begun"))
            begun = counted.withColumn("begins", F.slice("sequence", 1, length - 1)).join(shorter, "begins")
            result = begun.select("sequence", "n_customers", (F.col("n_customers") / F.col("n_begun")).alias("confidence"))
            all_found = result if length == 2 else all_found.unionByName(result)
        found = counted
    if length <= 2:
        return spark.createDataFrame([], "sequence array<string>, n_customers bigint, confidence double")
    return all_found


# ---------------------------------------------------------------- jobs

def reorder_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_survival(read_table(spark, data_dir, "order_records"))


def next_purchase_sequences_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return next_purchase_sequences(read_table(spark, data_dir, "order_records"), output_dir(spark, "next_purchase_sequences", out_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

REORDER_SURVIVAL_SQL = f"""WITH {ORDER_ROWS_SQL},
days AS (SELECT DISTINCT {_bn('customer_name')} AS customer, {_any_date(_st('order_date'))} AS day FROM body),
known AS (SELECT * FROM days WHERE customer IS NOT NULL AND day IS NOT NULL),
ranked AS (SELECT customer, day, lead(day) OVER w AS second, row_number() OVER w AS i FROM known WINDOW w AS (PARTITION BY customer ORDER BY day)),
waited AS (SELECT coalesce(second, (SELECT max(day) FROM known)) - day AS days, second IS NOT NULL AS again FROM ranked WHERE i = 1),
rows_ AS (SELECT days, count(*) AS n, count(*) FILTER (WHERE again) AS n_reordered FROM waited GROUP BY 1),
risk AS (SELECT days, n_reordered, (sum(n) OVER (ORDER BY days DESC))::BIGINT AS n_at_risk FROM rows_)
SELECT days::INTEGER AS days, n_at_risk, n_reordered, product(1 - n_reordered / n_at_risk) OVER (ORDER BY days) AS share_waiting
FROM risk WHERE n_reordered > 0"""

#: Follows each sequence from its earliest possible end, for any length.
NEXT_PURCHASE_SEQUENCES_SQL = f"""WITH RECURSIVE {ORDER_ROWS_SQL},
bought AS (SELECT DISTINCT {_bn('customer_name')} AS customer, {_any_date(_st('order_date'))} AS day, {_bn('category')} AS category FROM body),
known AS (SELECT * FROM bought WHERE customer IS NOT NULL AND day IS NOT NULL AND category IS NOT NULL),
follows AS (
  SELECT customer, [category] AS sequence, min(day) AS day FROM known GROUP BY 1, 2
  UNION ALL
  SELECT f.customer, list_append(f.sequence, k.category), min(k.day) FROM follows f JOIN known k ON f.customer = k.customer AND k.day > f.day GROUP BY 1, 2
),
counted AS (SELECT sequence, count(*) AS n FROM follows GROUP BY 1)
SELECT c.sequence, c.n AS n_customers, c.n / b.n AS confidence FROM counted c JOIN counted b ON b.sequence = c.sequence[:-2]
WHERE len(c.sequence) > 1 AND c.n >= 2 AND c.n >= 0.01 * (SELECT count(DISTINCT customer) FROM known)"""
