"""Token counts of texts under a byte-level byte-pair vocabulary.

Counting needs no token ids.  A pre-token of ``n`` bytes starts as ``n`` symbols
in a linked list, and a heap holds the adjacent pairs that may merge, lowest rank
first.  Every merge takes away one symbol, so the count is ``n`` minus the merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table

# How byte-level vocabularies cut a text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Counts of so many pre-tokens stay in a worker's memory; longer ones aren't stored.
CACHED = 1 << 17
CACHED_LENGTH = 40


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def merge_table(merges: list) -> dict[tuple[int, int], tuple[int, int]]:
    """Rank and resulting symbol of each mergeable pair; bytes are symbols 0 to 255."""
    symbols, table = byte_symbols(), {}
    for rank, pair in enumerate(merges):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merged = symbols.setdefault(left + right, len(symbols))
        table[symbols[left], symbols[right]] = rank, merged
    return table


def count_symbols(text: bytes, table: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols left after all merges of one pre-token."""
    size = count = len(text)
    symbols = list(text)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [(table[pair][0], i) for i, pair in enumerate(zip(text, text[1:])) if pair in table]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= size:
            continue
        found = table.get((symbols[i], symbols[j]))
        if found is None or found[0] != rank:
            continue  # one of the two has merged since
        count -= 1
        symbols[i], symbols[j] = found[1], -1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if following := table.get((found[1], symbols[k])):
                heapq.heappush(heap, (following[0], i))
        if before[i] >= 0 and (preceding := table.get((symbols[before[i]], found[1]))):
            heapq.heappush(heap, (preceding[0], before[i]))
    return count


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[str], int]:
    """A function that counts a text's tokens, loaded once per worker."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    table = merge_table(vocabulary["model"]["merges"])
    special = [token["content"] for token in vocabulary["added_tokens"]]
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count(word: str) -> int:
        return count_symbols(word.encode(), table)

    cached = lru_cache(maxsize=CACHED)(count)

    def count_text(text: str) -> int:
        parts = cut.split(text)
        total = len(parts) - 1
        for part in parts:
            words = PRE_TOKENS.findall(part)
            if words and max(map(len, words)) > CACHED_LENGTH:
                total += sum(count(w) if len(w) > CACHED_LENGTH else cached(w) for w in words)
            else:
                total += sum(map(cached, words))
        return total

    return count_text


def token_counts(
    docs: DataFrame, vocabulary: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of each text under a ``tokenizers`` JSON file of byte-level merges.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` for each input row, whole
    texts without added tokens; a special token's string inside a text is one
    token.  Null counts as an empty text.  ``vocabulary`` is a path that every
    worker can open.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            counts = [counter(text.as_py() or "") for text in batch.column("text")]
            yield batch.set_column(2, "n_tokens", pa.array(counts, pa.int64())).drop_columns(["text"])

    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_tokens"),
        F.col(text_column).alias("text"),
    )
    return texts.mapInArrow(count, texts.drop("text").schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, under the vocabulary in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path)
