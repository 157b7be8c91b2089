"""Text files as ``(file_name, line_no, line)`` rows, with 1-based line numbers.

Line numbers come from a distributed ``zipWithIndex`` written with DataFrame
operations: every file split is counted, the small per-split table gets running
offsets per file, and each line adds its position inside its split. No file is
ever read by a single task, however large it is. Readers number lines only on request:
without numbers they read the files once and shuffle nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import any_order_date
from tallyspark.functions.numbers import grouped_decimal
from tallyspark.functions.text import strip_ws
from tallyspark.operators.joins import lookup_join
from tallyspark.operators.once import with_columns_once
from tallyspark.sources.csv_text import split_fields, well_formed

MAX_SPLITS_BROADCAST = 2_000_000


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Text files under ``path`` as ``file_name, line_no, line`` (1-based line numbers per file); without ``line_no``
    unless ``numbered``. No line is lost: if files change while they are read, its number is null."""
    if not numbered:
        return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("row_id")))
    splits = (raw.groupBy("file_name", "split_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")))
    in_file = Window.partitionBy("file_name").orderBy("split_start")
    offsets = splits.select(
        "file_name", "split_start", "first_id",
        (F.sum("n").over(in_file) - F.col("n")).alias("offset"))
    # One row per file split: bounded by input size / split size (about 800k rows
    # for 100 TB in 128 MB splits), so it is broadcast up to a larger bound than a
    # general lookup rather than shuffling every line to join it.
    numbered = lookup_join(raw, offsets, ["file_name", "split_start"], "left", MAX_SPLITS_BROADCAST)
    return numbered.select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line")


def _position(numbered: bool) -> list[str]:
    return ["file_name", "line_no"] if numbered else ["file_name"]


def read_delimited(spark: SparkSession, path: str, fields: dict[str, int],
                   header_marker: tuple[str, str] | None = None, numbered: bool = True) -> DataFrame:
    """Text files split at every comma, quotes being ordinary characters.

    ``fields`` maps output names to 0-based positions; a missing position gives null.
    ``header_marker=(column, word)`` drops lines whose ``column`` equals ``word``
    ignoring case and surrounding white space, wherever they occur. This is the
    plain split legacy jobs used; see ``read_csv_lines`` for quote-aware reading.
    """
    lines = read_text_lines(spark, path, numbered)
    parts = F.split(F.col("line"), ",", -1)
    out = lines.select(*_position(numbered), *[F.get(parts, pos).alias(name) for name, pos in fields.items()])
    if header_marker:
        col, word = header_marker
        out = out.filter(~F.coalesce(F.lower(strip_ws(col)) == word.lower(), F.lit(False)))
    return out


def read_centroids_csv(spark: SparkSession, path: str) -> DataFrame:
    """A centroid file (header line, then one centre per line, every field a number)
    as ``class_id, centroid``; the class id is the 1-based position after the header."""
    lines = read_text_lines(spark, path).filter((F.col("line_no") > 1) & (strip_ws("line") != ""))
    values = F.transform(F.split(F.col("line"), ","), lambda x: strip_ws(x).try_cast("double"))
    return lines.select((F.col("line_no") - 1).cast("int").alias("class_id"), values.alias("centroid"))


def read_csv_lines(spark: SparkSession, path: str, columns: list[str],
                   header_marker: tuple[str, str] | None = None, numbered: bool = True) -> DataFrame:
    """Quote-aware CSV files as string columns plus ``file_name`` and ``line_no``.

    Fields are unquoted and stripped of surrounding white space; an empty field is
    an empty string. Lines that are not well formed or have a different field count
    get null fields and ``well_formed = false`` so that callers can quarantine them.
    ``header_marker=(column, word)`` drops lines whose ``column`` equals ``word``
    ignoring case, wherever they occur.
    """
    lines = with_columns_once(read_text_lines(spark, path, numbered),
                              {"_f": split_fields("line", len(columns)), "_ok": well_formed("line", len(columns))})
    out = lines.select(
        *_position(numbered),
        *[F.when(F.col("_ok"), F.get("_f", i)).alias(name) for i, name in enumerate(columns)],
        F.col("_ok").alias("well_formed"))
    if header_marker:
        col, word = header_marker
        out = out.filter(~F.coalesce(F.lower(F.col(col)) == word.lower(), F.lit(False)))
    return out


def read_typed_csv(spark: SparkSession, path: str, types: dict[str, str],
                   header_marker: tuple[str, str] | None = None) -> DataFrame:
    """Quote-aware CSV files as a table with the columns and SQL types of ``types``, in file order of the fields.

    Header rows, blank lines and lines that are not well formed are left out. Text is stripped, and
    null if empty. Decimals may have commas between thousands, dates any format of
    ``any_order_date``; what its type can't hold is null."""
    lines = read_csv_lines(spark, path, list(types), header_marker, numbered=False).where("well_formed")
    return lines.select(*[_typed(name, kind).alias(name) for name, kind in types.items()])


def _typed(name: str, kind: str) -> Column:
    text = F.nullif(F.col(name), F.lit(""))
    if kind.startswith("decimal"):
        return grouped_decimal(text, *map(int, kind[8:-1].split(",")))
    return any_order_date(text) if kind == "date" else text.try_cast(kind)


def read_lookup(spark: SparkSession, path: str, key: int = 0, value: int = 4, width: int = 5, header: str | None = None) -> DataFrame:
    """A quote-aware CSV lookup file of ``width`` fields as ``key, value``: fields ``key`` and ``value`` (0-based), stripped; when
    a key repeats, its last line wins, by file name and line. Line 1 of each file is a header or, with ``header``,
    the lines whose key is that word in any case. One grouped aggregation, so the list may be large
    and lie in many files."""
    names = [f"f{i}" for i in range(width)]
    rows = read_csv_lines(spark, path, names, (names[key], header) if header else None).where("well_formed")
    rows = rows if header else rows.where("line_no > 1")
    return rows.groupBy(F.col(names[key]).alias("key")).agg(F.max_by(names[value], F.struct("file_name", "line_no")).alias("value"))
