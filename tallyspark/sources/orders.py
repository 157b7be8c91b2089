"""Exported order lines (fifteen text fields) as typed order rows.

Header rows may appear anywhere in an export (files are concatenated), channel and
ids carry stray white space, and amounts can be empty, ``n/a``, ``TBD`` or quoted
and thousands-grouped. Only plain decimals are accepted as amounts: quantity as
``decimal(12,2)``, unit price as ``decimal(18,4)`` (rounded half up on read), so
revenue sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import plain_decimal
from tallyspark.functions.text import blank_to_null, strip_ws

ORDER_COLUMNS = ["order_number", "channel", "customer_name", "product_code", "order_date",
                 "ship_date", "ship_mode", "city", "postal_code", "region_name", "store_id",
                 "category", "quantity", "discount", "unit_price"]
HEADER_MARKER = "ordernumber"
UNKNOWN_CHANNEL = "UNKNOWN"


def is_header(order_number="order_number") -> Column:
    """True for a header row (``ordernumber`` in any case, padded or not)."""
    c = F.col(order_number) if isinstance(order_number, str) else order_number
    return F.coalesce(F.lower(strip_ws(c)) == HEADER_MARKER, F.lit(False))


def drop_order_headers(raw: DataFrame) -> DataFrame:
    """Order lines without the header rows found anywhere in the export."""
    return raw.filter(~is_header())


def channel_key(c="channel") -> Column:
    """Stripped channel text, ``UNKNOWN`` when null or empty; case is kept."""
    return F.coalesce(blank_to_null(c), F.lit(UNKNOWN_CHANNEL))


def parse_order_records(raw: DataFrame) -> DataFrame:
    """Typed rows: stripped keys (empty -> null), ``order_year`` from the first four
    consecutive digits of the date text, exact decimal amounts and ``amount``."""
    q = plain_decimal(strip_ws("quantity"), 12, 2)
    p = plain_decimal(strip_ws("unit_price"), 18, 4)
    year = F.nullif(F.regexp_extract(strip_ws("order_date"), r"([0-9]{4})", 1), F.lit(""))
    return (drop_order_headers(raw).select(
        blank_to_null("order_number").alias("order_number"),
        blank_to_null("channel").alias("channel"),
        blank_to_null("order_date").alias("order_date"),
        year.cast("int").alias("order_year"),
        blank_to_null("store_id").alias("store_id"),
        blank_to_null("category").alias("category"),
        q.alias("quantity"),
        p.alias("unit_price"))
        .withColumn("amount", F.col("quantity") * F.col("unit_price")))


def valid_orders(parsed: DataFrame) -> DataFrame:
    """Rows whose quantity and unit price both parsed: the rows revenue is made of."""
    return parsed.filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())


def order_records_quarantine(raw: DataFrame) -> DataFrame:
    """Non-header rows whose quantity or price does not parse, with the raw texts."""
    q_bad = plain_decimal(strip_ws("quantity"), 12, 2).isNull()
    p_bad = plain_decimal(strip_ws("unit_price"), 18, 4).isNull()
    reason = (F.when(q_bad & p_bad, "bad_both").when(q_bad, "bad_quantity")
              .when(p_bad, "bad_price"))
    return (drop_order_headers(raw)
            .select(blank_to_null("order_number").alias("order_number"), F.col("quantity").alias("raw_quantity"),
                    F.col("unit_price").alias("raw_unit_price"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
