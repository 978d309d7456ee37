"""Finding benchmark texts inside training documents.

Every benchmark item is cut into windows of ten words.  Their hashes go to all
workers as a sorted set, documents are scanned window by window, and the words
behind each hash that occurs are compared before it counts as a hit.

The set is sent in blocks of a fixed number of windows.  Any usual benchmark
fits one block and so takes one scan; a larger collection takes one more scan
for each further block, so memory stays bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import rows_with
from basketry.llm.words import ALPHANUMERIC, Words, hashed_windows, hashed_words, slices
from basketry.sources.tables import read_table

# Items of fewer words don't get a document removed.
MIN_REMOVAL_WORDS = 5
WINDOW_WORDS = 10
# Windows sent to the workers at a time, about 150 bytes each.
BLOCK_WINDOWS = 500_000


def _phrase(words: Words, first: int, size: int) -> bytes:
    return b" ".join(
        words.data[s:e].tobytes() for s, e in zip(words.starts[first:first + size], words.ends[first:first + size])
    )


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part in slices(batch, "text"):
            words = hashed_words(part.column("text"), ALPHANUMERIC)
            for item, begin, end in zip(part.column("item_id").to_pylist(), words.first[:-1], words.first[1:]):
                size = min(WINDOW_WORDS, int(end - begin))
                if size:
                    hashes = hashed_windows(words.hashes[begin:end], size).view(np.int64).tolist()
                    rows += [(h, size, _phrase(words, begin + i, size), item) for i, h in enumerate(hashes)]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["hash", "size", "phrase", "item_id"]
        )


def _scan(texts: DataFrame, windows: list) -> DataFrame:
    """Add the hit words and items of one block of windows to those found before."""
    known: dict[int, dict[int, dict[bytes, list[int]]]] = defaultdict(dict)
    for row in windows:
        known[row["size"]].setdefault(row["hash"], {})[bytes(row["phrase"])] = row["items"]
    sent = texts.sparkSession.sparkContext.broadcast(dict(known))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size = {
            size: (np.sort(np.fromiter(hashes, np.int64, len(hashes))), hashes) for size, hashes in sent.value.items()
        }
        for batch in batches:
            for part in slices(batch, "text"):
                words = hashed_words(part.column("text"), ALPHANUMERIC)
                hits: dict[int, set[int]] = defaultdict(set)
                items: dict[int, set[int]] = defaultdict(set)
                for size, (wanted, phrases) in by_size.items():
                    hashes = hashed_windows(words.hashes, size).view(np.int64)
                    place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                    for at in np.flatnonzero(wanted[place] == hashes).tolist():
                        row = int(np.searchsorted(words.first, at, side="right")) - 1
                        if at + size > words.first[row + 1]:
                            continue
                        found = phrases[int(hashes[at])].get(_phrase(words, at, size))
                        if found is not None:
                            hits[row].update(range(at - words.first[row], at - words.first[row] + size))
                            items[row].update(found)
                before = part.column("hits").to_pylist(), part.column("items").to_pylist()
                merged = [
                    [sorted(new[i].union(old)) if i in new else old for i, old in enumerate(olds)]
                    for new, olds in zip((hits, items), before)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(words.counts().astype(np.int64)),
                     *(pa.array(m, pa.list_(pa.int64())) for m in merged)],
                    ["doc_id", "text", "n_words", "hits", "items"],
                )

    return texts.mapInArrow(scan, texts.schema)


def contaminated_words(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Which words and items of the benchmark each document holds.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z lower-cased.  A window is ten consecutive words of an item, or all words
    of an item that has fewer.  Returns for each input row ``doc_id, n_words``,
    the positions of ``hit_words`` inside any occurring window, and the
    ``item_ids`` of these windows.  Null and wordless texts hold nothing and
    hit nothing; an item without an id still hits.  Repeated items count once.
    Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    windows = (
        items.mapInArrow(_item_windows, "hash long, size int, phrase binary, item_id long")
        .groupBy("hash", "size", "phrase").agg(F.collect_set("item_id").alias("items"))
    )
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    none = F.array().cast("array<long>")
    scanned = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        none.alias("hits"), none.alias("items"),
    )
    for block in range(blocks):
        scanned = _scan(scanned, windows.filter(F.pmod("hash", F.lit(blocks)) == block).collect())
    return scanned.select("doc_id", "n_words", F.col("hits").alias("hit_words"), F.col("items").alias("item_ids"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_REMOVAL_WORDS) -> DataFrame:
    """The documents that hold no window of any benchmark item of ``min_words`` words or more.

    Shorter items are common phrases, and a document may hold them by chance.
    """
    words = F.size(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)))
    hit = contaminated_words(docs, benchmark.filter(words >= min_words)).filter(F.size("hit_words") > 0)
    return rows_with(docs, hit, keep_them=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words hit, benchmark items found with their digest, and the verdict."""
    found = contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
