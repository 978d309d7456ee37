"""Reading documents and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir


def keep(df: DataFrame) -> DataFrame:
    """Compute a result once and store it in the shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# Ids sent to every executor at most, about 16 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def rows_with(rows: DataFrame, ids: DataFrame, keep_them: bool = True, most: int = BROADCAST_IDS) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, or those whose isn't.

    Texts are much larger than ids, so a counted, small enough list of ids goes
    to the texts instead of the texts through a shuffle.  A step that sends several
    lists at once lowers ``most``, since the driver holds them all.
    """
    ids = sent_if_small(keep(ids.select("doc_id").distinct()), most)
    return rows.join(ids, "doc_id", "left_semi" if keep_them else "left_anti").select(*rows.columns)


def sent_if_small(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """Mark a stored table of a few ids per row for broadcasting if it has few enough rows."""
    return F.broadcast(ids) if ids.count() <= most else ids


# Rows of documents that go to a Python worker at a time; texts are long, and an
# executor holds several such batches.
BATCH_ROWS = 500


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the memory of Python steps over texts that are computed within the block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)
