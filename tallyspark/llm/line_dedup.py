"""Remove boilerplate lines: lines that many different sites publish.

How many sites carry a line is estimated with HyperLogLog sketches that merge by
aggregation; only lines whose estimate is close to the limit get an exact distinct count.
Of each boilerplate line the first occurrence stays (smallest id, then text), so no text is lost from the corpus.

Every line with a word in it counts. Lines of one or two words also repeat by chance, so they need
more sites than others; passages of 50 words or more hardly ever do and need only a few.

Everything is built-in DataFrame work. Only lines seen often enough, on two sites at
least, get a sketch, so unique lines cost one small aggregation row each.

Defined results: a null text stays null and an empty one empty; a null site counts as one
site of its own; repeated rows (same id and text) are treated alike; rows with equal ids
and different texts are separate; extra columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

LINE = ["line_hash", "line_length", "min_sites"]
TEXT = ["id", "text_hash", "text_length"]


def _text_key(id_col: Column, text: Column) -> list[Column]:
    return [id_col.alias("id"), F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_length")]


def lines_of(docs: DataFrame, id_col: str, text_col: str, site_col: str,
             min_sites: int, short_sites: int, long_sites: int) -> DataFrame:
    """Each line that is not blank: its text's key, position and hash, and the sites it may not reach."""
    text = docs[text_col]
    lines = docs.select(*_text_key(docs[id_col], text), F.coalesce(docs[site_col].cast("string"), F.lit("")).alias("site"),
                        F.posexplode(F.split(text, "\n")).alias("position", "line"))
    has_words = lambda n: F.col("line").rlike(rf"^\s*+\S++(\s++\S++){{{n - 1}}}")
    limit = F.when(~has_words(3), short_sites).when((F.length("line") >= 99) & has_words(50), long_sites).otherwise(min_sites)
    return lines.where(F.col("line").rlike(r"\S")).select(
        *TEXT, "site", "position", F.xxhash64("line").alias("line_hash"), F.length("line").alias("line_length"),
        limit.alias("min_sites"))


def boilerplate(lines: DataFrame, precision: int, margin: float) -> DataFrame:
    """Lines found on their ``min_sites`` sites or more, with their first occurrence."""
    first = F.min(F.struct(*TEXT, "position")).alias("first")
    sketched = lines.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(precision))).alias("sites"), first)
    near = F.abs(F.col("sites") - F.col("min_sites")) <= F.greatest(F.lit(1.0), margin * F.col("min_sites"))
    exact = (lines.join(sketched.where(near).select(*LINE), LINE, "left_semi")
             .groupBy(*LINE).agg(F.count_distinct("site").alias("exact_sites")))
    return (sketched.join(exact, LINE, "left")
            .where(F.coalesce("exact_sites", "sites") >= F.col("min_sites")).select(*LINE, "first"))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``: the runs between them."""
    lines = F.split(text, "\n")
    bounds = F.concat(F.array(F.lit(-1)), F.sort_array(dropped), F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda k: F.slice(
        lines, F.get(bounds, k) + 2, F.get(bounds, k + 1) - F.get(bounds, k) - 1))
    return F.array_join(F.flatten(runs), "\n")


def remove_boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             site_col: str = "source", min_sites: int = 10, short_sites: int = 20,
                             long_sites: int = 3, precision: int = 12, margin: float = 0.05) -> DataFrame:
    """``docs`` as a struct column ``row`` with its text cleaned, and ``n_removed``, the number
    of lines taken out: those on ``min_sites`` sites or more, or ``short_sites`` for lines of one or
    two words and ``long_sites`` for lines of 50 words or more."""
    lines = lines_of(docs, id_col, text_col, site_col, min_sites, short_sites, long_sites)
    often = (lines.groupBy(*LINE).agg(F.count("*").alias("n"), F.min("site").alias("low"), F.max("site").alias("high"))
             .where((F.col("n") >= F.col("min_sites")) & (F.col("low") != F.col("high"))).select(*LINE))
    shared = stored(lines.join(often, LINE, "left_semi"), "shared-lines")
    found = stored(boilerplate(shared, precision, margin), "boilerplate-lines")
    dropped = (shared.join(found, LINE).where(F.struct(*TEXT, "position") != F.col("first"))
               .groupBy(*TEXT).agg(F.collect_set("position").alias("dropped")))
    whole = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    keyed = whole.select("row", *[c.alias(f"doc_{name}") for name, c in zip(TEXT, _text_key(F.col("row")[id_col], text))])
    joined = keyed.join(dropped, [F.col(f"doc_{name}").eqNullSafe(F.col(name)) for name in TEXT], "left")
    cleaned = F.when(F.col("dropped").isNotNull(), _without(text, F.col("dropped"))).otherwise(text)
    return joined.select(F.col("row").withField(f"`{text_col}`", cleaned).alias("row"),
                         F.coalesce(F.size("dropped"), F.lit(0)).alias("n_removed"))


def drop_boilerplate(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with boilerplate lines removed. A text that consisted of nothing else is
    left out: each of its lines stays where it occurred first."""
    cleaned = remove_boilerplate_lines(docs, **options)
    text = F.col("row")[options.get("text_col", "text")]
    return cleaned.where((F.col("n_removed") == 0) | text.rlike(r"\S")).select("row.*")
