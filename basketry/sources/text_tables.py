"""Folders of delimited text files whose headings differ from file to file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import MissingColumnsError

# Files named in an error about missing columns.
FILES_NAMED = 20


def letters(name) -> Column:
    """A heading by its letters alone, in lower case: "Visitors-IN " is "visitorsin"."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z]", ""))


def split_fields(line) -> Column:
    """Values of a comma-separated line, null where empty; a quoted value may hold commas."""
    values = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(values, lambda x: F.nullif(F.regexp_replace(x, r'^\s*"|"\s*$', ""), F.lit("")))


def read_text_tables(spark: SparkSession, path: str, skip: int = 0) -> DataFrame:
    """Lines below the heading of every comma-separated file: ``file_name, line, names, fields``.

    The heading follows ``skip`` lines of preamble.  ``names`` are its columns as
    written and ``fields`` the line's values in that order, null where empty.  Files
    are split among tasks as usual; the heading must lie in a file's first part.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    top = lines.where("_part = 0").groupBy("file_name").agg(F.min("_id").alias("_top"))
    lines = lines.join(top, "file_name")
    number = F.col("_id") - F.col("_top")
    headings = lines.where((F.col("_part") == 0) & (number == skip)).select("file_name", F.col("line").alias("_heading"))
    return lines.where((F.col("_part") > 0) | (number > skip)).join(headings, "file_name").select(
        "file_name", "line", split_fields("_heading").alias("names"), split_fields("line").alias("fields")
    )


def pick_columns(rows: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Add the wanted columns, matched with each file's headings by their letters.

    Stops before any row is used if a file lacks one, and lists what is missing where.
    """
    wanted = list(wanted)
    rows = rows.withColumn("_letters", F.transform("names", letters))
    place = {name: F.array_position("_letters", letters(F.lit(name))) for name in wanted}
    missing = F.filter(F.array(*(F.when(at == 0, F.lit(name)) for name, at in place.items())), lambda x: x.isNotNull())
    lacking = (
        rows.select("file_name", missing.alias("missing")).where(F.size("missing") > 0).distinct()
        .orderBy("file_name").limit(FILES_NAMED).collect()
    )
    if lacking:
        listed = "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in lacking)
        raise MissingColumnsError(f"missing columns: {listed}")
    return rows.withColumns({name: F.get("fields", (at - 1).cast("int")) for name, at in place.items()}).drop("_letters")
