"""Text report formats and table output.

Keyed JSON report: one line per key, ``<key as JSON><TAB><values as JSON array>``,
e.g. ``"Web"\t[2, 24.5]``, lines ordered by key text. Numbers are written plainly, floats in shortest decimal
form with no exponent (``24.5``, ``100``). A single value is written without the array.

Fixed-width report: every field left-aligned and padded with spaces to at least
``width`` characters, never cut, fields joined with no separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_value(df: DataFrame, name: str) -> Column:
    """JSON text of one scalar column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        digits = c.cast("decimal(38,10)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(digits, "0+$", ""), r"\.$", "")
        return F.when(c.isNull(), "null").otherwise(trimmed)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("string"), F.lit("null"))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(F.lower(c.cast("string")), F.lit("null"))
    # A one-element JSON array of the value, brackets removed: a JSON string.
    encoded = F.to_json(F.array(c.cast("string")))
    return encoded.substr(F.lit(2), F.length(encoded) - 2)


def keyed_json_lines(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One ``line`` per row plus the key, for ordering."""
    vals = F.concat_ws(", ", *[json_value(df, v) for v in values])
    vals = vals if len(values) == 1 else F.concat(F.lit("["), vals, F.lit("]"))
    return df.select(F.col(key).alias("_key"),
                     F.concat(json_value(df, key), F.lit("\t"), vals).alias("line"))


def write_keyed_json(df: DataFrame, path: str, key: str, values: list[str]) -> None:
    """Write the keyed report as text files; part files follow key order."""
    (keyed_json_lines(df, key, values).orderBy("_key").select("line")
     .write.mode("errorifexists").text(path))


def _pad(c: Column, width: int) -> Column:
    s = c.cast("string")
    return F.concat(s, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(s))))


def fixed_width_lines(df: DataFrame, columns: list[str], width: int = 20) -> DataFrame:
    """One ``line`` per row: each column left-aligned to at least ``width`` characters."""
    return df.select(F.concat(*[_pad(F.coalesce(F.col(c).cast("string"), F.lit("")), width)
                                for c in columns]).alias("line"))


def write_fixed_width(df: DataFrame, path: str, columns: list[str], width: int = 20) -> None:
    """Write the fixed-width lines as text files to ``path``."""
    fixed_width_lines(df, columns, width).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, so later steps read the
    stored result instead of recomputing it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """Text files written by a report writer, as a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))
