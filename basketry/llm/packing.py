"""Packing token sequences into training windows of one length.

Each document becomes token ids with an end mark.  Whole windows are cut off long
documents first.  What is left is shared out among windows by multiway
differencing: every piece starts as a partition of its own with one filled
window, and the two partitions with the largest imbalance are merged again and
again, the fullest windows of one on the emptiest of the other.  That gives
windows of nearly equal size.  If one exceeds the capacity, a further window is
added and the pieces are shared out anew.

The small gap that all windows then have is filled by cutting up the documents of
the least filled window or two, so hardly any other document is divided and no
window needs padding.  Each task packs groups of documents as it reads them, a
bounded number of tokens at a time, and nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.words import slices
from basketry.sources.tables import read_table

WINDOW = 4096
END_ID = 2
# Windows that are filled together.
GROUP_WINDOWS = 64
END = np.uint32(END_ID)
# What the vocabulary adds to the last token of a word.
WORD_END = "</w>"
# Words and their tokens that a task remembers, in bytes; then it starts afresh.
REMEMBERED_BYTES = 1 << 23
# Bytes of text encoded at a time, one text at least.
TEXT_BYTES = 1 << 22

# A piece: document (a number within the task), begin and end.
Piece = tuple[int, int, int]


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Share out items among windows so that their sums are nearly equal.

    Returns the items of each window, the fullest window first.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    # Each partial partition: minus its imbalance, a number to break ties, sums in
    # descending order less the smallest, and the items of each window as nested pairs.
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size if windows > 1 else 0
        heap.append((-int(sums[0]), item, sums, [item] + [None] * (windows - 1)))
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        (_, _, a, items_a), (_, _, b, items_b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = a + b[::-1]
        items = [y if x is None else x if y is None else (x, y) for x, y in zip(items_a, reversed(items_b))]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), number, sums, [items[i] for i in order.tolist()]))
    return [_flat(items) for items in heap[0][3]]


def _flat(items: object) -> list[int]:
    out, stack = [], [items]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack += x
        elif x is not None:
            out.append(x)
    return sorted(out)


def _balanced(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of nearly equal size, none beyond the capacity."""
    sizes = [end - begin for _, begin, end in pieces]
    windows = -(-sum(sizes) // capacity)
    while True:
        shared = difference(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in shared):
            return [[pieces[i] for i in items] for items in shared]
        windows += 1


def pack(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and pieces left over that fill less than one.

    Every piece must be shorter than the capacity.
    """
    windows = _balanced(pieces, capacity)
    full = sum(end - begin for _, begin, end in pieces) // capacity
    spare = [piece for window in windows[full:] for piece in window]
    for window in windows[:full]:
        gap = capacity - sum(end - begin for _, begin, end in window)
        while gap:
            document, begin, end = spare.pop()
            cut = min(end, begin + gap)
            window.append((document, begin, cut))
            gap -= cut - begin
            if cut < end:
                spare.append((document, cut, end))
    return windows[:full], spare


def _last_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows for the rest of a task; each has a power of two as its length and so needs no padding."""
    windows = []
    pieces = list(reversed(pieces))
    total = sum(end - begin for _, begin, end in pieces)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        windows.append([])
        while room:
            document, begin, end = pieces.pop()
            cut = min(end, begin + room)
            windows[-1].append((document, begin, cut))
            room -= cut - begin
            if cut < end:
                pieces.append((document, cut, end))
    return windows


class Vocabulary:
    """Token ids of words, remembered once the tokenizer has given them.

    This is for tokenizers that split at white space and drop it.  Tokens never
    reach across it, nor from a letter or digit into a stop or comma.  So a text's
    tokens are those of the stretches between such places, one after another.
    Capitals A-Z have the tokens of small letters.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._size = 0
        tokens = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self._ends_word[[i for token, i in tokens.items() if token.endswith(WORD_END)]] = True

    def _learn(self, words: list[str]) -> None:
        # Words of letters alone are encoded as one text and told apart by their last tokens.
        plain = [word for word in words if word.isalpha()]
        joined = self._tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.uint32)
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) == len(plain):
            data, begin = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self._known[word] = data[begin:end]
                begin = end
        rest = [word for word in words if word not in self._known]
        for word, encoding in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._known[word] = array("I", encoding.ids).tobytes()
        self._size += sum(len(word) + len(self._known[word]) for word in words)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's token ids and the end mark; a null is an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        apart = pc.replace_substring(pc.replace_substring_regex(texts, "([A-Za-z0-9])([.,])", r"\1 \2"), "\n", " ")
        # A text with this may name a special token, where capitals matter.  (ascii_lower
        # misplaces the texts of a slice, but these are new arrays.)
        small = pc.if_else(pc.match_substring(apart, "<|"), apart, pc.ascii_lower(apart))
        split = pc.split_pattern(small, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if self._size > REMEMBERED_BYTES:
            self._known.clear()
            self._size = 0
        if new := [word for word in distinct if word not in self._known]:
            self._learn(new)
        tokens = [self._known[word] for word in distinct]
        ids = np.frombuffer(b"".join(tokens), np.uint32)
        lengths = np.array([len(x) // 4 for x in tokens], np.int64)
        begins = np.cumsum(lengths) - lengths
        which = words.indices.to_numpy()
        lengths = lengths[which]
        total = np.concatenate(([0], np.cumsum(lengths)))
        ids = ids[np.repeat(begins[which] - total[:-1], lengths) + np.arange(total[-1])]
        ends = total[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [np.append(ids[i:j], END) for i, j in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """One vocabulary per worker, which remembers words from task to task."""
    return Vocabulary(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and its tokens with the end mark."""
    vocabulary = load_vocabulary(path)
    for batch in batches:
        for part in slices(batch, "text", limit=TEXT_BYTES):
            yield from zip(part.column("doc_id").to_pylist(), vocabulary.encode(part.column("text")))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """Pack the tokens of all documents into windows without padding.

    Returns one row per piece of a document: ``doc_id, start`` (its place in the
    document), ``doc_tokens`` (the document's number of tokens), ``sequence_id,
    offset`` (its place in the window) and ``tokens``.  Windows are full, but
    for the last few of each task, whose lengths are powers of two.

    A null text is an empty one and gives the end mark alone.  Each input row
    is packed, also if it repeats another or has no id.  Other columns are
    ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        documents: dict[int, tuple[int | None, np.ndarray]] = {}
        waiting: list[Piece] = []
        size = number = 0

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal first_id
            columns: list[list] = [[] for _ in range(6)]
            for pieces in windows:
                offset = 0
                for document, begin, end in pieces:
                    doc_id, tokens = documents[document]
                    row = (doc_id, begin, len(tokens), first_id, offset, tokens[begin:end])
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += end - begin
                first_id += 1
            lengths = np.cumsum([0, *(len(tokens) for tokens in columns[5])], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(lengths, np.concatenate(columns[5]).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in columns[:5]), tokens],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "tokens"],
            )

        for doc_id, tokens in _encoded(batches, tokenizer_path):
            number += 1
            documents[number] = doc_id, tokens
            whole = len(tokens) // window * window
            for begin in range(0, whole, GROUP_WINDOWS * window):
                end = min(whole, begin + GROUP_WINDOWS * window)
                yield rows([[(number, at, at + window)] for at in range(begin, end, window)])
            if whole < len(tokens):
                waiting.append((number, whole, len(tokens)))
                size += len(tokens) - whole
            else:
                del documents[number]
            if size >= GROUP_WINDOWS * window:
                full, waiting = pack(waiting, window)
                yield rows(full)
                documents = {document: documents[document] for document, _, _ in waiting}
                size = sum(end - begin for _, begin, end in waiting)
        full, waiting = pack(waiting, window) if waiting else ([], [])
        if last := full + _last_windows(waiting):
            yield rows(last)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        packed, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens array<int>"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ends = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        data = np.ascontiguousarray(tokens.flatten().to_numpy(zero_copy_only=False), "<u4")
        digests = [zlib.crc32(data[i:j]) for i, j in zip(ends[:-1], ends[1:])]
        kept = batch.drop_columns(["tokens"])
        yield kept.append_column("length", pa.array(np.diff(ends), pa.int64())).append_column(
            "ids_crc32", pa.array(digests, pa.int64())
        )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, packed; token ids are given by their checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).mapInArrow(
        _digests,
        "doc_id long, start long, doc_tokens long, sequence_id long, offset long, length long, ids_crc32 long",
    )
