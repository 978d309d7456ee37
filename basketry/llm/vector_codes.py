"""Compact codes for embedding vectors by product quantization.

Each vector is cut into eight parts, and each part is replaced by the number of
the nearest of 16 codebook entries for its position.  All arithmetic is on
integers, so a result doesn't depend on how rows are spread over tasks.

The nearest entry is found with a geometric near-neighbor access tree over the
entries.  A node holds a few split points; every other entry belongs to the
split point nearest to it.  For each pair of a split point and a subtree, the
node keeps the smallest and the largest distance between them.  Once the
distance of a query to a split point is known, a subtree is passed over if these
bounds put all of it strictly farther away than the best entry so far.

A round of learning sends the codebooks, a few thousand numbers, to the tasks.
Each task returns sums of its own, which are added up per number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketry.llm.storage import keep
from basketry.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger components would not leave room for squared distances in 64 bits.
LARGEST_COMPONENT = 32_768
SPLIT_POINTS = 4
# More than the relative error of a distance computed from a squared one.
ROUNDING = 1e-9


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


@dataclass
class Node:
    """Split points of one level, the subtree below each, and distance bounds between both."""

    splits: list[int]
    below: list[Node | None] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def build_tree(entries: np.ndarray, members: list[int] | None = None) -> Node:
    """The tree over the entries; split points are chosen far apart from one another."""
    members = list(range(len(entries))) if members is None else members
    splits = [members[0]]
    nearest = _squared(entries[members], entries[splits[0]])
    while len(splits) < min(SPLIT_POINTS, len(members)):
        rest = np.where(np.isin(members, splits), -1, nearest)
        splits.append(members[int(rest.argmax())])
        nearest = np.minimum(nearest, _squared(entries[members], entries[splits[-1]]))
    groups: list[list[int]] = [[] for _ in splits]
    for member in members:
        if member not in splits:
            groups[int(_squared(entries[splits], entries[member]).argmin())].append(member)
    distance = [
        [np.sqrt(_squared(entries[[split, *group]], entries[other]).astype(float)) for split, group in zip(splits, groups)]
        for other in splits
    ]
    return Node(
        splits,
        [build_tree(entries, group) if group else None for group in groups],
        np.array([[d.min() for d in row] for row in distance]) * (1 - ROUNDING),
        np.array([[d.max() for d in row] for row in distance]) * (1 + ROUNDING),
    )


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest entry, the lower index on ties, and its squared distance."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    index = np.zeros(len(queries), np.int64)

    def search(node: Node, rows: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(node.splits)), bool)
        for i, split in enumerate(node.splits):
            asked = np.flatnonzero(open_[:, i])
            at = rows[asked]
            squared = _squared(queries[at], entries[split])
            closer = (squared < best[at]) | ((squared == best[at]) & (split < index[at]))
            best[at[closer]], index[at[closer]] = squared[closer], split
            distance, radius = np.sqrt(squared.astype(float)), np.sqrt(best[at].astype(float)) * (1 + ROUNDING)
            near, far = distance * (1 - ROUNDING) - radius, distance * (1 + ROUNDING) + radius
            open_[asked] &= ~((near[:, None] > node.high[i]) | (far[:, None] < node.low[i]))
        for i, child in enumerate(node.below):
            if child is not None and open_[:, i].any():
                search(child, rows[open_[:, i]])

    search(tree, np.arange(len(queries)))
    return index, best


def _parts(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as ``(rows, parts, width)``."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), PARTS, -1)


def _assigned(books: np.ndarray, trees: list[Node], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = [nearest_entries(trees[p], books[p], parts[:, p]) for p in range(PARTS)]
    return np.stack([index for index, _ in found], axis=1), sum(squared for _, squared in found)


def _next_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of the parts nearest to it, rounded down; unused entries stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in books]
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = _parts(batch.column("vector"))
                codes, _ = _assigned(books, trees, parts)
                for p in range(PARTS):
                    np.add.at(total[p, :, :-1], codes[:, p], parts[:, p])
                    total[p, :, -1] += np.bincount(codes[:, p], minlength=books.shape[1])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for cell, value in vectors.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        total.flat[cell] = value
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def _usable(rows: DataFrame) -> DataFrame:
    """Scaled integer vectors of one length, that of the smallest id, filled up to a multiple of the parts."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_COMPONENT))
    rows = rows.filter((F.size("vector") > 0) & whole)
    first = rows.filter("id is not null").agg(F.min(F.struct("id", F.size("vector").alias("n")))["n"]).first()[0]
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    padding = F.array_repeat(F.lit(0), -(first or 0) % PARTS)
    return keep(rows.filter(F.size("vector") == F.lit(first)).withColumn("vector", F.concat(scaled, padding)))


def _first_books(vectors: DataFrame) -> np.ndarray:
    ids = [r[0] for r in vectors.select("id").filter("id is not null").distinct().orderBy("id").limit(ENTRIES).collect()]
    rows = vectors.filter(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    if not rows:
        return np.zeros((PARTS, 0, 0), np.int64)
    entries = np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), PARTS, -1)
    return entries.transpose(1, 0, 2).copy()


def compress_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and code every vector with them.

    Returns ``id, group, code, error`` for each usable row, and the codebooks by
    part, entry and component.  ``code`` lists the entries' numbers, ``error``
    is the squared distance between the scaled vector and its entries.

    A row is left out if its vector is null or empty, or has a component that is null,
    not finite, or 32,768 or more in size; so is a vector whose length is not
    that of the smallest id.  Lengths that eight doesn't divide are filled up
    with zeros.  Of rows that repeat an id, all are coded, and the least vector
    may begin a codebook.  With fewer than 16 ids, codebooks are shorter; with
    none, there are no rows.  Other columns are ignored.
    """
    kinds = {name: rows.schema[column].dataType for name, column in (("id", id_column), ("group", group_column))}
    vectors = _usable(rows.select(
        F.col(id_column).alias("id"), F.col(group_column).alias("group"), F.col(vector_column).alias("vector")
    ))
    schema = StructType([
        *(StructField(name, kind) for name, kind in kinds.items()),
        StructField("code", StringType()), StructField("error", LongType()),
    ])
    books = _first_books(vectors)
    if books.size == 0:
        return rows.sparkSession.createDataFrame([], schema), books
    for _ in range(ROUNDS):
        books = _next_books(vectors, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                codes, error = _assigned(books, trees, _parts(batch.column("vector")))
                text = pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("group"), text, pa.array(error)], schema.names
                )

    return vectors.mapInArrow(code, schema), books


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings of a data folder, with the error summed per label and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = keep(coded)
    totals = coded.groupBy(F.col("group").alias("label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, coded["group"].eqNullSafe(totals["label"])).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
