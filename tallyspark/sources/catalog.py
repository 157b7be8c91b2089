"""Product catalogue CSV lines as typed products, plus the lines rejected.

Each line is one CSV record with five fields (``product_id, product_name,
category, brand, list_price``). Names often hold commas and are then quoted, so the
split is quote-aware. Files start with a header and may repeat it inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import base10_int, plain_double
from tallyspark.functions.text import strip_ws
from tallyspark.operators.once import with_columns_once
from tallyspark.sources.csv_text import first_field, split_fields, well_formed

N_FIELDS = 5
HEADER_MARKER = "product_id"


def classify_catalog_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null for a product line;
    else ``blank``, ``header`` or ``malformed``). The line is split once."""
    parsed = with_columns_once(lines, {"_f": split_fields("line", N_FIELDS),
                                       "_ok": well_formed("line", N_FIELDS),
                                       "_first": first_field("line")})
    f = F.col("_f")
    product_id = F.when(F.col("_ok"), base10_int(F.get(f, 0)))
    reason = (F.when(strip_ws("line") == "", "blank")
              .when(F.lower("_first") == HEADER_MARKER, "header")
              .when(product_id.isNull(), "malformed"))
    return parsed.select(
        "file_name", "line_no",
        product_id.alias("product_id"),
        F.get(f, 1).alias("product_name"),
        F.get(f, 2).alias("category"),
        F.get(f, 3).alias("brand"),
        plain_double(F.get(f, 4)).alias("list_price"),
        reason.alias("reason"))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Product rows of the catalogue lines that are well-formed five-field records."""
    return (classify_catalog_lines(lines).filter(F.col("reason").isNull())
            .select("product_id", "product_name", "category", "brand", "list_price",
                    "file_name", "line_no"))


def catalog_rejected_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that are not product records, with the reason."""
    return (classify_catalog_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))
