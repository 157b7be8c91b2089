"""Sales reports over exported order lines and the store list.

Revenue is always the exact decimal sum of ``quantity * unit_price`` over rows whose
amounts both parse, with no discount applied; rounding happens once, after summing.

Store reports pre-aggregate orders per ``store_id`` before joining the store list,
so the join sees one row per store however skewed the orders are (one store can
carry a large share of all orders), and the lookup side is broadcast only after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import TIME_OF_DAY, any_order_date
from tallyspark.functions.text import blank_to_null, strip_ws
from tallyspark.operators.joins import lookup_join
from tallyspark.operators.moving import trailing_mean
from tallyspark.operators.once import with_columns_once
from tallyspark.operators.topk import top_k
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import blank_null as _bn, plain_decimal as _dec, strip as _st
from tallyspark.sinks.reports import write_keyed_json, write_table, read_lines_back
from tallyspark.sources.orders import (
    channel_key, drop_order_headers, order_records_quarantine, parse_order_records, valid_orders,
)
from tallyspark.sources.tables import read_table


def _revenue(places: int | None = 2):
    total = F.sum("amount")
    return (F.round(total, places) if places is not None else total).cast("double").alias("revenue")


# ---------------------------------------------------------------- order reports

def channel_order_counts(raw: DataFrame) -> DataFrame:
    """Order lines per channel (rows, not distinct orders); amounts are not read."""
    return (drop_order_headers(raw).groupBy(channel_key().alias("channel"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def channel_revenue(parsed: DataFrame) -> DataFrame:
    """Valid order lines and exact gross revenue per channel, rounded half up to 2 places after summing."""
    return (valid_orders(parsed).groupBy(channel_key().alias("channel"))
            .agg(F.count(F.lit(1)).alias("n_orders"), _revenue()))


def yearly_revenue(parsed: DataFrame) -> DataFrame:
    """Valid order lines and gross revenue per order year (first four consecutive digits of the date text)."""
    return (valid_orders(parsed).filter(F.col("order_year").isNotNull())
            .groupBy(F.col("order_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_orders"), _revenue()))


def channel_year_revenue(parsed: DataFrame) -> DataFrame:
    """Valid order lines and gross revenue per channel and order year; summing over channels gives ``yearly_revenue``."""
    return (valid_orders(parsed).filter(F.col("order_year").isNotNull())
            .groupBy(channel_key().alias("channel"), F.col("order_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_orders"), _revenue()))


def category_revenue(parsed: DataFrame) -> DataFrame:
    """Valid order lines, units and gross revenue per product category (null category is its own group)."""
    return (valid_orders(parsed).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("quantity").cast("double").alias("units"), _revenue()))


def order_totals(parsed: DataFrame) -> DataFrame:
    """Per order number: all lines, valid lines, units and value of the valid ones."""
    valid = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    return (parsed.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("quantity"))).cast("double"), F.lit(0.0)).alias("units"),
        F.coalesce(F.round(F.sum(F.when(valid, F.col("amount"))), 2).cast("double"),
                   F.lit(0.0)).alias("value")))


MDY_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def order_date(parsed_date_col: str = "order_date"):
    """A date from ``M/d/yyyy`` (optionally followed by a time) or ``yyyy-MM-dd`` text."""
    d = strip_ws(parsed_date_col)

    def build(pattern: str, y: int, m: int, day: int):
        ymd = F.concat_ws("-", F.regexp_extract(d, pattern, y), F.regexp_extract(d, pattern, m),
                          F.regexp_extract(d, pattern, day))
        return F.try_to_date(ymd, "yyyy-M-d")

    return (F.when(d.rlike(MDY_DATE), build(MDY_DATE, 3, 1, 2))
            .when(d.rlike(ISO_DATE), build(ISO_DATE, 1, 2, 3)))


def monthly_revenue_moving_avg(parsed: DataFrame, window_size: int = 3) -> DataFrame:
    """Monthly gross revenue and its trailing mean over the last ``window_size`` months present (gaps skipped)."""
    monthly = (with_columns_once(valid_orders(parsed), {"_d": order_date()}).filter(F.col("_d").isNotNull())
               .groupBy(F.trunc("_d", "month").alias("month"))
               .agg(F.sum("amount").alias("_revenue")))
    averaged = trailing_mean(monthly, "month", {"_avg": "_revenue"}, window_size, places=None)
    return averaged.select("month", F.round("_revenue", 2).cast("double").alias("revenue"),
                           F.round("_avg", 2).cast("double").alias("avg_revenue"))


def channel_month_revenue(parsed: DataFrame) -> DataFrame:
    """Order lines and gross revenue per channel and order month, over valid rows
    whose date is readable (see ``any_order_date``)."""
    dated = with_columns_once(valid_orders(parsed), {"_d": any_order_date()}).filter(F.col("_d").isNotNull())
    return (dated.groupBy(channel_key().alias("channel"), F.trunc("_d", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), _revenue()))


def repeat_customers(raw: DataFrame) -> DataFrame:
    """Customers who ordered on more than one day: distinct order numbers and order
    days, first and last order date. Uses every non-header line whose customer name
    (stripped, case kept) is not empty and whose date is readable
    (see ``any_order_date``); amounts are not needed.

    Distinct counts are planned as two aggregations, the first by (customer, order)
    and (customer, day), so a customer with a large share of all lines is combined on
    the map side.
    """
    rows = with_columns_once(drop_order_headers(raw), {"_d": any_order_date()}).select(
        blank_to_null("customer_name").alias("customer"), blank_to_null("order_number").alias("order_number"),
        F.col("_d").alias("day"))
    rows = rows.filter(F.col("customer").isNotNull() & F.col("day").isNotNull())
    return (rows.groupBy("customer").agg(
        F.count_distinct("order_number").alias("n_orders"), F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_order"), F.max("day").alias("last_order"))
        .filter(F.col("n_days") > 1))


def customer_cohorts(raw: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them, and what share, ordered
    again in each later month. Every non-header line with a customer and a readable date counts."""
    months = (drop_order_headers(raw).select(blank_to_null("customer_name").alias("customer"),
                                             F.trunc(any_order_date(), "month").alias("month"))
              .where("customer is not null and month is not null").distinct())
    first = F.min("month").over(Window.partitionBy("customer"))
    counted = (months.withColumn("cohort", first)
               .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
               .agg(F.count("*").alias("n_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort"))
    return counted.select("cohort", "months_since", "n_customers", (F.col("n_customers") / size).alias("share"))


def categories_bought_together(raw: DataFrame) -> DataFrame:
    """Ordered pairs of categories found in the same orders: the number of such orders, the
    confidence (share of the category's orders that hold the other) and the lift over chance."""
    held = (drop_order_headers(raw).select(blank_to_null("order_number").alias("order_number"),
                                           blank_to_null("category").alias("category"))
            .where("order_number is not null and category is not null")
            .groupBy("order_number").agg(F.collect_set("category").alias("categories")))
    total = held.count()
    one = held.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    pairs = (held.where(F.size("categories") > 1).withColumn("category", F.explode("categories"))
             .select("category", F.explode("categories").alias("other_category")).where("category != other_category")
             .groupBy("category", "other_category").agg(F.count("*").alias("n_orders")))
    other = one.select(F.col("category").alias("other_category"), F.col("n").alias("n_other"))
    return pairs.join(one, "category").join(other, "other_category").select(
        "category", "other_category", "n_orders", (F.col("n_orders") / F.col("n")).alias("confidence"),
        (F.col("n_orders") * F.lit(float(total)) / (F.col("n") * F.col("n_other"))).alias("lift"))


# ---------------------------------------------------------------- store reports

def store_lookup_last_wins(stores: DataFrame) -> DataFrame:
    """Current state per store: the line with the greatest line number wins.

    Line 1 is the header whatever it holds. Ids and states are stripped, case kept.
    """
    return (stores.filter(F.col("line_no") != 1)
            .groupBy(strip_ws("store_id").alias("store_id"))
            .agg(F.max_by(strip_ws("state"), F.col("line_no")).alias("state")))


def store_directory_conflicts(stores: DataFrame) -> DataFrame:
    """Stores listed on more than one line, with the first and the current state and whether they differ."""
    body = stores.filter(F.col("line_no") != 1).select(
        strip_ws("store_id").alias("store_id"), strip_ws("state").alias("state"), "line_no")
    return (body.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("state", "line_no").alias("first_state"),
        F.max_by("state", "line_no").alias("current_state"))
        .filter(F.col("n_lines") > 1)
        .withColumn("changed", F.col("first_state") != F.col("current_state")))


def _per_store(parsed: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Valid orders summed per store id (and extra keys): the join input."""
    return (valid_orders(parsed).groupBy("store_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("_amount")))


def state_revenue(parsed: DataFrame, stores: DataFrame) -> DataFrame:
    """Exact gross revenue per state of the selling store, over orders whose store id is in the current store list."""
    per_store = _per_store(parsed).filter(F.col("store_id").isNotNull())
    matched = lookup_join(per_store, store_lookup_last_wins(stores), "store_id")
    return matched.groupBy("state").agg(F.sum("_amount").cast("double").alias("revenue"))


def state_revenue_share(parsed: DataFrame, stores: DataFrame) -> DataFrame:
    """Each state's gross revenue and its share of all matched revenue (4 places).

    The total is one distributed sum over the per-state table, used as a literal."""
    per_store = _per_store(parsed).filter(F.col("store_id").isNotNull())
    matched = lookup_join(per_store, store_lookup_last_wins(stores), "store_id")
    per_state = matched.groupBy("state").agg(F.sum("_amount").alias("_revenue"))
    total = per_state.agg(F.sum("_revenue")).first()[0]
    # Divide as doubles: a decimal quotient would be cut to six places before rounding.
    share = (F.round(F.col("_revenue").cast("double") / F.lit(float(total)), 4) if total
             else F.lit(None).cast("double"))
    return per_state.select("state", F.col("_revenue").cast("double").alias("revenue"), share.alias("share"))


def state_channel_revenue(parsed: DataFrame, stores: DataFrame) -> DataFrame:
    """Matched order lines and gross revenue per store state and channel; summing over channels gives ``state_revenue``."""
    keyed = valid_orders(parsed).withColumn("channel", channel_key())
    per_store = _per_store(keyed, ["channel"]).filter(F.col("store_id").isNotNull())
    matched = lookup_join(per_store, store_lookup_last_wins(stores), "store_id")
    return (matched.groupBy("state", "channel")
            .agg(F.sum("n_orders").alias("n_orders"), F.sum("_amount").cast("double").alias("revenue")))


def top_stores_by_revenue(parsed: DataFrame, stores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest gross revenue (ties by id), with their current state if listed."""
    per_store = (_per_store(parsed).filter(F.col("store_id").isNotNull())
                 .withColumn("revenue", F.col("_amount").cast("double")))
    best = top_k(per_store, k, [F.col("_amount").desc(), F.col("store_id").asc()])
    named = lookup_join(best, store_lookup_last_wins(stores), "store_id", "left")
    return named.select(F.col("rank").cast("int").alias("rank"), "store_id", "state", "n_orders",
                        "revenue")


def unmatched_store_revenue(parsed: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue lost by the state report: null store ids and ids not in the list.

    A left anti join keeps null ids, since null never equals a listed id.
    """
    lookup = store_lookup_last_wins(stores).select("store_id")
    missing = lookup_join(_per_store(parsed), lookup, "store_id", "left_anti")
    return missing.select("store_id", "n_orders", F.col("_amount").cast("double").alias("revenue"))


def dedup_order_records(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (null equals null), headers dropped."""
    return drop_order_headers(raw).dropDuplicates()


# ---------------------------------------------------------------- jobs

def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_records")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_records(_orders(spark, data_dir))


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_directory")


def _keyed_report(spark: SparkSession, report: DataFrame, job: str, key: str, values: list[str],
                  out_dir: str | None) -> DataFrame:
    """Store the report table, write it as a keyed JSON text report beside it and
    return the stored table."""
    out = output_dir(spark, job, out_dir)
    table = write_table(report, f"{out}/table")
    write_keyed_json(table, f"{out}/report", key, values)
    return table


def parse_order_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "parse_order_records", out_dir)
    return write_table(_parsed(spark, data_dir), f"{out}/orders")


def order_records_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows that cannot enter revenue figures to ``quarantine`` and the rows
    that can to ``valid``; returns the quarantine table."""
    out = output_dir(spark, "order_records_quarantine", out_dir)
    raw = _orders(spark, data_dir)
    write_table(valid_orders(parse_order_records(raw)), f"{out}/valid")
    return write_table(order_records_quarantine(raw), f"{out}/quarantine")


def dedup_order_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "dedup_order_records", out_dir)
    return write_table(dedup_order_records(_orders(spark, data_dir)), f"{out}/orders")


def channel_order_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _keyed_report(spark, channel_order_counts(_orders(spark, data_dir)),
                         "channel_order_counts", "channel", ["n_orders"], out_dir)


def channel_revenue_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _keyed_report(spark, channel_revenue(_parsed(spark, data_dir)),
                         "channel_revenue", "channel", ["n_orders", "revenue"], out_dir)


def keyed_json_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The channel revenue report as keyed JSON lines, read back from the written files."""
    out = output_dir(spark, "keyed_json_report", out_dir)
    table = write_table(channel_revenue(_parsed(spark, data_dir)), f"{out}/table")
    write_keyed_json(table, f"{out}/report", "channel", ["n_orders", "revenue"])
    return read_lines_back(spark, f"{out}/report")


def yearly_revenue_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _keyed_report(spark, yearly_revenue(_parsed(spark, data_dir)),
                         "yearly_revenue", "year", ["n_orders", "revenue"], out_dir)


def channel_year_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_year_revenue(_parsed(spark, data_dir))


def category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue(_parsed(spark, data_dir))


def order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(_parsed(spark, data_dir))


def monthly_revenue_moving_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_moving_avg(_parsed(spark, data_dir))


def store_lookup_last_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_lookup_last_wins(_stores(spark, data_dir))


def store_directory_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_directory_conflicts(_stores(spark, data_dir))


def repeat_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customers(_orders(spark, data_dir))


def channel_month_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_month_revenue(_parsed(spark, data_dir))


def state_revenue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_revenue_share(_parsed(spark, data_dir), _stores(spark, data_dir))


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohorts(_orders(spark, data_dir))


def categories_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories_bought_together(_orders(spark, data_dir))


def state_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_revenue(_parsed(spark, data_dir), _stores(spark, data_dir))


def state_channel_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_channel_revenue(_parsed(spark, data_dir), _stores(spark, data_dir))


def top_stores_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stores_by_revenue(_parsed(spark, data_dir), _stores(spark, data_dir))


def unmatched_store_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_store_revenue(_parsed(spark, data_dir), _stores(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)


ORDER_ROWS_SQL = f"""
body AS (
  SELECT * FROM order_records WHERE coalesce(lower({_st('order_number')}) <> 'ordernumber', true)
),
parsed AS (
  SELECT {_bn('order_number')} AS order_number, {_bn('channel')} AS channel,
         {_bn('order_date')} AS order_date,
         TRY_CAST(nullif(regexp_extract({_st('order_date')}, '([0-9]{{4}})', 1), '') AS INTEGER) AS order_year,
         {_bn('store_id')} AS store_id, {_bn('category')} AS category,
         {_dec('quantity', 12, 2)} AS quantity, {_dec('unit_price', 18, 4)} AS unit_price
  FROM body
),
valid AS (
  SELECT *, quantity * unit_price AS amount, coalesce(channel, 'UNKNOWN') AS channel_key
  FROM parsed WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
),
lookup AS (
  SELECT {_st('store_id')} AS store_id, arg_max({_st('state')}, line_no) AS state
  FROM store_directory WHERE line_no <> 1 GROUP BY 1
)"""

PARSE_ORDER_RECORDS_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT order_number, channel, order_date, order_year, store_id, category, quantity, unit_price,
       quantity * unit_price AS amount FROM parsed"""

ORDER_RECORDS_QUARANTINE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT order_number, raw_quantity, raw_unit_price, reason FROM (
  SELECT order_number, quantity AS raw_quantity, unit_price AS raw_unit_price,
         CASE WHEN q IS NULL AND p IS NULL THEN 'bad_both' WHEN q IS NULL THEN 'bad_quantity'
              WHEN p IS NULL THEN 'bad_price' END AS reason
  FROM (SELECT *, {_dec('quantity', 12, 2)} AS q, {_dec('unit_price', 18, 4)} AS p FROM body))
WHERE reason IS NOT NULL"""

DEDUP_ORDER_RECORDS_SQL = f"""WITH {ORDER_ROWS_SQL} SELECT DISTINCT * FROM body"""

CHANNEL_ORDER_COUNTS_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT coalesce({_bn('channel')}, 'UNKNOWN') AS channel, count(*) AS n_orders FROM body GROUP BY 1"""

CHANNEL_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT channel_key AS channel, count(*) AS n_orders, round(sum(amount), 2)::DOUBLE AS revenue
FROM valid GROUP BY 1"""

YEARLY_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT order_year AS year, count(*) AS n_orders, round(sum(amount), 2)::DOUBLE AS revenue
FROM valid WHERE order_year IS NOT NULL GROUP BY 1"""

CHANNEL_YEAR_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT channel_key AS channel, order_year AS year, count(*) AS n_orders,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM valid WHERE order_year IS NOT NULL GROUP BY 1, 2"""

CATEGORY_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT category, count(*) AS n_orders, sum(quantity)::DOUBLE AS units,
       round(sum(amount), 2)::DOUBLE AS revenue FROM valid GROUP BY 1"""

ORDER_TOTALS_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT order_number, count(*) AS n_lines,
       count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) AS n_valid,
       coalesce(sum(quantity) FILTER (WHERE unit_price IS NOT NULL)::DOUBLE, 0.0) AS units,
       coalesce(round(sum(quantity * unit_price), 2)::DOUBLE, 0.0) AS value
FROM parsed GROUP BY 1"""

MONTHLY_REVENUE_MOVING_AVG_SQL = f"""WITH {ORDER_ROWS_SQL},
dated AS (
  SELECT amount, CASE
    WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')
      THEN try_strptime(split_part(order_date, ' ', 1), '%m/%d/%Y')
    WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN try_strptime(order_date, '%Y-%m-%d') END AS d
  FROM valid
),
monthly AS (
  SELECT date_trunc('month', d)::DATE AS month, sum(amount) AS revenue FROM dated WHERE d IS NOT NULL GROUP BY 1
)
SELECT month, round(revenue, 2)::DOUBLE AS revenue,
       round(avg(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2)::DOUBLE AS avg_revenue
FROM monthly"""

STORE_LOOKUP_LAST_WINS_SQL = f"""WITH {ORDER_ROWS_SQL} SELECT store_id, state FROM lookup"""

STORE_DIRECTORY_CONFLICTS_SQL = f"""
SELECT store_id, n_lines, first_state, current_state, first_state <> current_state AS changed FROM (
  SELECT {_st('store_id')} AS store_id, count(*) AS n_lines,
         arg_min({_st('state')}, line_no) AS first_state, arg_max({_st('state')}, line_no) AS current_state
  FROM store_directory WHERE line_no <> 1 GROUP BY 1) WHERE n_lines > 1"""

STATE_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT l.state, sum(v.amount)::DOUBLE AS revenue FROM valid v JOIN lookup l ON v.store_id = l.store_id
GROUP BY 1"""

STATE_CHANNEL_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT l.state, v.channel_key AS channel, count(*) AS n_orders, sum(v.amount)::DOUBLE AS revenue
FROM valid v JOIN lookup l ON v.store_id = l.store_id GROUP BY 1, 2"""

TOP_STORES_BY_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL},
per_store AS (
  SELECT store_id, count(*) AS n_orders, sum(amount) AS revenue FROM valid
  WHERE store_id IS NOT NULL GROUP BY 1
)
SELECT rank, store_id, state, n_orders, revenue FROM (
  SELECT row_number() OVER (ORDER BY p.revenue DESC, p.store_id)::INTEGER AS rank, p.store_id, l.state,
         p.n_orders, p.revenue::DOUBLE AS revenue
  FROM per_store p LEFT JOIN lookup l ON p.store_id = l.store_id) WHERE rank <= 10"""

UNMATCHED_STORE_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT v.store_id, count(*) AS n_orders, sum(v.amount)::DOUBLE AS revenue
FROM valid v LEFT JOIN lookup l ON v.store_id = l.store_id WHERE l.store_id IS NULL GROUP BY 1"""

def _any_date(c: str) -> str:
    """DuckDB date of an order date text in any of the exports' formats."""
    day = f"split_part({c}, ' ', 1)"
    tried = [(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%m/%d/%y"),
             (r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"), (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")]
    return "(CASE " + " ".join(f"WHEN regexp_full_match({c}, '{p}{TIME_OF_DAY}') THEN try_strptime({day}, '{f}')" for p, f in tried) + " END)::DATE"


CHANNEL_MONTH_REVENUE_SQL = f"""WITH {ORDER_ROWS_SQL},
dated AS (
  SELECT channel_key, amount, {_any_date('order_date')} AS d
  FROM valid
)
SELECT channel_key AS channel, date_trunc('month', d)::DATE AS month, count(*) AS n_orders,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2"""

STATE_REVENUE_SHARE_SQL = f"""WITH {ORDER_ROWS_SQL},
per_state AS (
  SELECT l.state, sum(v.amount) AS revenue FROM valid v JOIN lookup l ON v.store_id = l.store_id GROUP BY 1
)
SELECT state, revenue::DOUBLE AS revenue,
       round((revenue / (SELECT sum(revenue) FROM per_state))::DECIMAL(30,10), 4)::DOUBLE AS share
FROM per_state"""

REPEAT_CUSTOMERS_SQL = f"""WITH {ORDER_ROWS_SQL},
dated AS (
  SELECT {_bn('customer_name')} AS customer, {_bn('order_number')} AS order_number, {_any_date(_st('order_date'))} AS day
  FROM body
)
SELECT customer, count(DISTINCT order_number) AS n_orders, count(DISTINCT day) AS n_days,
       min(day) AS first_order, max(day) AS last_order
FROM dated WHERE customer IS NOT NULL AND day IS NOT NULL GROUP BY 1 HAVING count(DISTINCT day) > 1"""

KEYED_JSON_REPORT_SQL = rf"""WITH {ORDER_ROWS_SQL}
SELECT to_json(channel_key) || chr(9) || '[' || count(*) || ', ' || regexp_replace((round(sum(amount), 2)::DOUBLE)::VARCHAR, '\.0$', '') || ']'
       AS line
FROM valid GROUP BY channel_key"""

CUSTOMER_COHORTS_SQL = f"""WITH {ORDER_ROWS_SQL},
months AS (
  SELECT DISTINCT {_bn('customer_name')} AS customer, date_trunc('month', {_any_date(_st('order_date'))})::DATE AS month FROM body
),
firsts AS (SELECT customer, month, min(month) OVER (PARTITION BY customer) AS cohort FROM months
           WHERE customer IS NOT NULL AND month IS NOT NULL),
counted AS (SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(*) AS n_customers FROM firsts GROUP BY 1, 2)
SELECT c.cohort, c.months_since, c.n_customers, c.n_customers / z.n_customers AS share
FROM counted c JOIN counted z ON c.cohort = z.cohort AND z.months_since = 0"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""WITH {ORDER_ROWS_SQL},
held AS (SELECT DISTINCT {_bn('order_number')} AS o, {_bn('category')} AS c FROM body
         WHERE {_bn('order_number')} IS NOT NULL AND {_bn('category')} IS NOT NULL),
one AS (SELECT c, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.c <> b.c GROUP BY 1, 2)
SELECT p.a AS category, p.b AS other_category, p.n AS n_orders, p.n / x.n AS confidence,
       p.n * (SELECT count(DISTINCT o) FROM held)::DOUBLE / (x.n * y.n) AS lift
FROM pairs p JOIN one x ON p.a = x.c JOIN one y ON p.b = y.c"""
