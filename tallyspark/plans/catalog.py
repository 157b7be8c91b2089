"""Product catalogue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numbers import exact_mean
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import strip as _st
from tallyspark.sinks.reports import write_keyed_json, write_table
from tallyspark.sources.catalog import catalog_rejected_lines, parse_catalog_lines
from tallyspark.sources.tables import read_table


def frequent_categories(products: DataFrame, more_than: int = 10) -> DataFrame:
    """Categories (stripped, case kept) with strictly more than ``more_than`` lines."""
    return (products.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > more_than))


def frequent_categories_raw_split(lines: DataFrame, more_than: int = 10) -> DataFrame:
    """The legacy count: the third piece of a split at every comma, quotes ignored.

    A quoted product name holding commas therefore yields fragments of the name,
    and header lines count as category ``category``.
    """
    pieces = F.split(F.col("line"), ",", -1)
    return (lines.filter(F.size(pieces) >= 3).groupBy(F.get(pieces, 2).alias("category"))
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > more_than))


def category_price_stats(products: DataFrame) -> DataFrame:
    """Per category: lines, distinct products, and min, max and mean list price (mean rounded half up to 2 places)."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("list_price").alias("min_price"),
        F.max("list_price").alias("max_price"),
        F.round(exact_mean("list_price"), 2).cast("double").alias("avg_price"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_lines")


def parse_catalog_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog_lines(_lines(spark, data_dir))


def catalog_rejected_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "catalog_rejected_lines", out_dir)
    return write_table(catalog_rejected_lines(_lines(spark, data_dir)), f"{out}/quarantine")


def frequent_categories_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "frequent_categories", out_dir)
    table = write_table(frequent_categories(parse_catalog_lines(_lines(spark, data_dir))), f"{out}/table")
    write_keyed_json(table, f"{out}/report", "category", ["n"])
    return table


def frequent_categories_raw_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_categories_raw_split(_lines(spark, data_dir))


def category_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_stats(parse_catalog_lines(_lines(spark, data_dir)))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _unquote(f: str) -> str:
    return (f"CASE WHEN {f} LIKE '\"%\"' AND length({f}) >= 2 "
            f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END")


_CATALOG_ROWS_SQL = f"""
split AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD})){{4}}') AS ok,
         list_transform(list_slice(regexp_extract_all(line, '({_FIELD})(?:,|$)', 1), 1, 5),
                        lambda x: {_st(_unquote('x'))}) AS fl,
         {_st(_unquote(f"regexp_extract(line, '^({_FIELD})', 1)"))} AS first
  FROM catalog_lines
),
classified AS (
  SELECT *, CASE WHEN ok AND regexp_full_match(fl[1], '[+-]?[0-9]+') THEN TRY_CAST(fl[1] AS BIGINT) END AS pid
  FROM split
),
reasons AS (
  SELECT *, CASE WHEN {_st('line')} = '' THEN 'blank' WHEN lower(first) = 'product_id' THEN 'header'
                 WHEN pid IS NULL THEN 'malformed' END AS reason
  FROM classified
),
products AS (
  SELECT pid AS product_id, fl[2] AS product_name, fl[3] AS category, fl[4] AS brand,
         TRY_CAST(fl[5] AS DOUBLE) AS list_price, file_name, line_no
  FROM reasons WHERE reason IS NULL
)"""

PARSE_CATALOG_LINES_SQL = f"WITH {_CATALOG_ROWS_SQL} SELECT * FROM products"

CATALOG_REJECTED_LINES_SQL = f"""WITH {_CATALOG_ROWS_SQL}
SELECT file_name, line_no, reason FROM reasons WHERE reason IS NOT NULL"""

FREQUENT_CATEGORIES_SQL = f"""WITH {_CATALOG_ROWS_SQL}
SELECT category, count(*) AS n FROM products GROUP BY 1 HAVING count(*) > 10"""

FREQUENT_CATEGORIES_RAW_SPLIT_SQL = """
SELECT string_split(line, ',')[3] AS category, count(*) AS n FROM catalog_lines
WHERE len(string_split(line, ',')) >= 3 GROUP BY 1 HAVING count(*) > 10"""

CATEGORY_PRICE_STATS_SQL = f"""WITH {_CATALOG_ROWS_SQL}
SELECT category, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
       min(list_price) AS min_price, max(list_price) AS max_price, round(avg(list_price)::DECIMAL(30,10), 2)::DOUBLE AS avg_price
FROM products GROUP BY 1"""
