"""Quality rules with the frequency of lines across a host's documents.

Pages of one host repeat menus, notices and footers.  A line that many documents
of a host hold is taken as such, removed from each, and a document that keeps too
few of its words is rejected.  Rules on the text alone go first.

All steps are DataFrame functions.  Line counts are summed on each partition
before they are shuffled, and only hashes of lines move, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import keep
from basketry.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents of one host that may share a line.
MAX_DOCUMENTS = 100
# Least share of a document's words outside removed lines.
MIN_KEPT_PERCENT = 30

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _words(text: Column | str) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def _without(text: Column | str, characters: str) -> Column:
    return F.translate(text, characters, "")


def normalized(line: Column) -> Column:
    """A line in lower case with its runs of digits as one 0 and single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "))


def text_measures(texts: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts of ``text``."""
    windows = F.when(
        F.size("words") >= 3,
        F.transform(
            F.slice("words", F.lit(1), F.size("words") - 2),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
        ),
    ).otherwise(F.array().cast("array<long>"))
    # Places of windows that occur twice or more, in order; each covers three words.
    repeated = F.array_sort(F.transform(
        F.filter("ranked", lambda x, i: (x["h"] == F.get("ranked", i + 1)["h"]) | (x["h"] == F.get("ranked", i - 1)["h"])),
        lambda x: x["i"],
    ))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x,
    )
    return (
        texts.withColumn("words", _words("text"))
        .withColumn("windows", windows)
        .withColumn("ranked", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
        .withColumn("places", repeated)
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, SPACES, " ")) != ""))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(_without("text", SPACES)).cast("long"))
        .withColumn("n_symbols", (F.length("text") - F.length(_without("text", SYMBOLS))).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", covered.cast("long"))
    )


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _line_hashes(text: Column | str) -> Column:
    """Each line with a word as its hash and its number of words."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(F.xxhash64(normalized(line)).alias("line"), F.size(_words(line)).alias("n")),
    )
    return F.filter(lines, lambda line: line["n"] > 0)


def _common_lines(measured: DataFrame) -> DataFrame:
    """Per document, the hashes of its lines that too many of its host hold."""
    lines = measured.select("doc_id", "host", F.explode(F.array_distinct("hashes.line")).alias("line"))
    per_document = lines.distinct()
    common = (
        per_document.groupBy("host", "line").agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > MAX_DOCUMENTS).drop("documents")
    )
    return (
        per_document.join(common, ["host", "line"]).groupBy("doc_id").agg(F.collect_set("line").alias("common"))
    )


def _judged(docs: DataFrame, id_column: str, text_column: str, host_column: str, *others: Column) -> DataFrame:
    """Measures and decisions, the hashes of common lines, and other columns of each document."""
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.coalesce(host_column, F.lit("")).alias("host"), *others,
    )
    repeats_much = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = text_measures(texts).select(
        "doc_id", "host", *MEASURES, ((F.col("n_words") < MIN_WORDS) | repeats_much).alias("base_failed"),
        _line_hashes("text").alias("hashes"), *texts.columns[3:],
    )
    # Measures and hashes are small and computed once; rows with texts are not stored.
    measured = measured if others else keep(measured)
    removed = F.aggregate(
        F.filter("hashes", lambda line: F.array_contains("common", line["line"])), F.lit(0), lambda n, line: n + line["n"]
    )
    remaining = F.col("n_words") - F.when(F.col("common").isNull(), 0).otherwise(removed)
    return measured.join(_common_lines(measured), "doc_id", "left").withColumn(
        "kept", ~F.col("base_failed") & (100 * remaining >= MIN_KEPT_PERCENT * F.col("n_words"))
    )


def quality_rules(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """Measure each document and decide whether it is kept.

    Returns ``doc_id``, the measures, ``base_failed`` (under 50 words, or over
    half of them in repeated three-word windows) and ``kept``.  Documents that
    pass lose each line that more than 100 documents of their host hold, and
    are kept if 30% of their words remain; ``without_common_lines`` returns
    their texts.  A null text counts as empty.  Rows without a host form one;
    rows that repeat an id count as one document with the lines of all.  Other
    columns are ignored.
    """
    return _judged(docs, id_column, text_column, host_column).select("doc_id", *MEASURES, "base_failed", "kept")


def without_common_lines(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_rules`` keeps, without the lines that many of their host hold.

    Columns stay as they are, but for ``text`` and, where present, ``n_chars``.
    """
    rows = _judged(docs, "doc_id", "text", "source", F.struct(*docs.columns).alias("_row")).filter("kept")
    lines = F.filter(
        F.split("_row.text", "\n"), lambda line: ~F.array_contains("common", F.xxhash64(normalized(line)))
    )
    text = F.when(F.col("common").isNull(), F.col("_row.text")).otherwise(F.array_join(lines, "\n"))
    values = {c: F.col("_row")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in values:
        values["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(v.alias(c) for c, v in values.items()))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents, their source taken as the host."""
    return quality_rules(read_table(spark, data_dir, "documents"))
