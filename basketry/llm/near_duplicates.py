"""Near-duplicate documents by one-permutation min-hashing.

Each document is the set of its five-word shingles.  One pass hashes every
shingle into one of 128 bins and keeps the smallest value per bin; an empty bin
borrows from a pseudo-randomly probed full one, which keeps the match
probability of two bins equal to the Jaccard similarity of the sets.  Four bins
form a band, and documents that agree on a band share a bucket.  Two sets of
similarity 0.75 miss each other in all 32 bands about five times in a million.

Pairs are not listed within a bucket.  Each bucket elects as its center the
member that shares most buckets with others, and only links to the center are
tested, on the full sets.  Members unlike their center are then compared with
the center's other candidates, in blocks of bounded size, and only links that
join separate groups are reported; so a link between two members is found even
if neither resembles the center.  Equal sets are reduced to one document first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.storage import keep, rows_with
from basketry.llm.words import NOT_SPACE, hashed_words, mix, random_odd, shingles, slices
from basketry.sources.tables import read_table

SHINGLE_WORDS = 5
BINS = 128
ROWS_PER_BAND = 4
SIMILAR_PERCENT = 75
# Shingles of the documents that one task compares with one another.
BLOCK_SHINGLES = 1_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bin_minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` minima per text, empty bins filled by probing.

    Bin ``i`` probes the same sequence of bins in every text and takes the
    first that was not empty.  Texts without shingles keep empty bins.
    """
    rows = len(first) - 1
    scattered = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    minima = np.full(rows * BINS, _EMPTY)
    row = np.repeat(np.arange(rows), np.diff(first))
    np.minimum.at(minima, row * BINS + (scattered % np.uint64(BINS)).astype(np.int64), scattered >> np.uint64(7))
    minima = minima.reshape(rows, BINS)
    full = minima != _EMPTY
    open_rows = np.flatnonzero(full.any(axis=1) & ~full.all(axis=1))
    attempt = 0
    while len(open_rows):
        attempt += 1
        probe = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        part = minima[open_rows]
        take = (part == _EMPTY) & full[open_rows][:, probe]
        part[take] = part[:, probe][take]
        minima[open_rows] = part
        open_rows = open_rows[(part == _EMPTY).any(axis=1)]
    return minima


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = BINS // ROWS_PER_BAND
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, first = shingles(hashed_words(part.column("text"), NOT_SPACE), SHINGLE_WORDS)
            sets = [_distinct(hashes[i:j]) for i, j in zip(first[:-1], first[1:])]
            minima = bin_minima(hashes, first).reshape(part.num_rows, bands, ROWS_PER_BAND)
            keys = mix((minima * random_odd(ROWS_PER_BAND, seed=3)).sum(axis=2) + np.arange(bands, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(part.num_rows + 1, dtype=np.int32) * bands, keys.ravel().view(np.int64)
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, first = shingles(hashed_words(part.column("text"), NOT_SPACE), SHINGLE_WORDS)
            sets = [_distinct(hashes[i:j]) for i, j in zip(first[:-1], first[1:])]
            ends = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(ends, values)], ["doc_id", "shingles"]
            )


def _star_pairs(unique: DataFrame) -> DataFrame:
    """``center, member`` for each document that shares a bucket with its center."""
    buckets = unique.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = keep(buckets.join(sizes, "bucket"))
    reach = shared.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centers = (
        shared.join(reach, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("negative"))).alias("best"))
        .select("bucket", (-F.col("best.negative")).alias("center"))
    )
    return (
        shared.join(centers, "bucket").filter("doc_id <> center")
        .select("center", F.col("doc_id").alias("member")).distinct()
    )


def _joining_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of members that are unlike their center, one for each pair of groups joined.

    Rows with ``asks`` are compared with those without; documents linked to
    the center already form one group.
    """
    others = group[~group["asks"]]
    sets = others["shingles"].to_list()
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    sizes = np.array([len(s) for s in sets])
    ids = others["member"].to_numpy()
    parent = {m: (-1 if linked else m) for m, linked in zip(group["member"], group["linked"])}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    found = []
    for asking in group[group["asks"]].itertuples():
        low = np.searchsorted(values, asking.shingles, side="left")
        length = np.searchsorted(values, asking.shingles, side="right") - low
        at = np.repeat(low - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        alike = 100 * common >= SIMILAR_PERCENT * (len(asking.shingles) + sizes - common)
        for other in ids[alike].tolist():
            a, b = root(asking.member), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((asking.member, other))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_beside_centers(tested: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between candidates of one center of which one or both are unlike it."""
    size = tested.groupBy("center").agg(
        F.sum("n").alias("total"), F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("unlike")
    )
    rows = (
        tested.join(size.filter("unlike > 0 and members > 1"), "center")
        .withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
        .withColumn("every", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    columns = ["center", "member", "linked"]
    asking = rows.filter(~F.col("linked")).select(
        *columns, F.lit(True).alias("asks"), F.col("own").alias("i"), F.col("every").alias("j")
    )
    asked = rows.select(*columns, F.lit(False).alias("asks"), F.col("every").alias("i"), F.col("own").alias("j"))
    return (
        asking.union(asked)
        .join(sets.withColumnRenamed("doc_id", "member"), "member")
        .groupBy("center", "i", "j")
        .applyInPandas(_joining_links, "a long, b long")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for each input row:
    the size of its set, the smallest id reachable over links, and whether
    that is its own.  A null or wordless text has no shingles and no links.
    A text of fewer than five words is one shingle.  Rows that repeat an id
    count as one document.  A row without an id has no component and is kept.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    marks = keep(texts.mapInArrow(
        _fingerprint, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    ))
    filled = marks.filter("n_shingles > 0 and doc_id is not null")
    equal = ["n_shingles", "set_a", "set_b"]
    copies = filled.groupBy(*equal).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    unique = filled.join(copies.select(F.col("first").alias("doc_id"), *equal), ["doc_id", *equal], "left_semi")
    pairs = keep(_star_pairs(unique.dropDuplicates(["doc_id", *equal])))

    needed = pairs.select(F.col("center").alias("doc_id")).union(pairs.select("member"))
    sets = keep(
        rows_with(texts, needed).mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")
        .dropDuplicates(["doc_id"])
    )
    member, center = (sets.toDF(name, f"{name}_set") for name in ("member", "center"))
    common = F.size(F.array_intersect("member_set", "center_set"))
    either = F.size("member_set") + F.size("center_set") - common
    tested = keep(
        pairs.join(member, "member").join(center, "center")
        .select("center", "member", F.size("member_set").alias("n"),
                (100 * common >= SIMILAR_PERCENT * either).alias("linked"))
    )
    links = tested.filter("linked").select("center", "member").union(_links_beside_centers(tested, sets))
    groups = connected_components(links)

    moved = (
        copies.join(groups, copies["first"] == groups["node"], "left")
        .filter("copies > 1 or component is not null")
        .select(*equal, F.coalesce("component", "first").alias("component"))
    )
    return (
        marks.join(moved, equal, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate of smaller id.

    Rows that share an id stay or go together.
    """
    return rows_with(docs, near_duplicates(docs).filter(~F.col("kept")), keep_them=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents of a data folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
