"""Encoding texts as SentencePiece ids, and decoding them.

An Aho-Corasick automaton over all pieces reports, in one pass over a text,
every piece that ends at each position.  Each report relaxes the best score of
its end position, and walking back from the end gives the best segmentation.
Characters that no piece covers become byte pieces.

Unigram models store log-probabilities, which are used as they are.  Models built
by merging store only the order of merges; a piece's log-probability is then
taken from its place in that order by Zipf's law.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketry.sources.tables import read_table

SPACE = "▁"  # stands for a space within pieces
CACHED = 1 << 17
CACHED_LENGTH = 40


class PieceCodec:
    """Encoder and decoder for one model file.

    Decoding gives back the very text: a space is put before each text and
    taken off again, and a text's own U+2581 is encoded as bytes.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        ids = range(model.get_piece_size())
        names = model.id_to_piece(list(ids))
        scores = [model.get_score(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if all(scores[i] == int(scores[i]) for i in plain):
            scores = [-math.log(2 - s) for s in scores]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        self.unknown = min(scores[i] for i in plain) - 10
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(names[i], (len(names[i]), scores[i], i))
        self.automaton.make_automaton()
        self.bytes = [b""] * len(names)
        for i in plain:
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        # No piece crosses these cuts, so each part has its own best segmentation.
        crossing = any(regex.search(rf"[^{SPACE}]{SPACE}|\n", names[i]) for i in plain)
        self.parts = regex.compile(r"(?s).+" if crossing else rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.cached = lru_cache(maxsize=CACHED)(self.best)

    def best(self, part: str) -> bytes:
        """The 32-bit ids of the segmentation with the highest sum of scores."""
        size = len(part)
        score = [0.0] + [-math.inf] * size
        step: list[tuple[int, int]] = [(1, -1)] * (size + 1)
        done = 0
        for end, (length, value, piece) in self.automaton.iter(part):
            end += 1
            while done < end - 1:
                done += 1
                if score[done - 1] + self.unknown > score[done]:
                    score[done], step[done] = score[done - 1] + self.unknown, (1, -1)
            if score[end - length] + value > score[end]:
                score[end], step[end] = score[end - length] + value, (length, piece)
        while done < size:
            done += 1
            if score[done - 1] + self.unknown > score[done]:
                score[done], step[done] = score[done - 1] + self.unknown, (1, -1)
        ids, at = [], size
        while at:
            length, piece = step[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte_ids[b] for b in reversed(part[at - 1].encode())]
            at -= length
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if SPACE in text:
            own = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
            pieces = own.join(self._encode(p) for p in (" " + text).split(SPACE))
        else:
            pieces = self._encode(" " + text)
        return np.frombuffer(pieces, np.int32)

    def _encode(self, text: str) -> bytes:
        parts = self.parts.findall(text.replace(" ", SPACE))
        return b"".join([self.cached(p) if len(p) <= CACHED_LENGTH else self.best(p) for p in parts])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(sentencepiece.SentencePieceProcessor(model_file=path))


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: ``doc_id, n_pieces, piece_ids`` for each input row.

    Null and empty texts have no pieces.  ``model`` is a path that every worker
    can open.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(ends, values)],
                ["doc_id", "n_pieces", "piece_ids"],
            )

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, n_pieces long, piece_ids array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, decoded from ``piece_ids``; no pieces give an empty text.

    A column ``text`` that is there already makes room for the decoded one.
    """
    encoded = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            texts = [codec.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column("piece_ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as piece ids, with the digest of the text that they decode to.

    The model is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), path)
    return decode_texts(encoded, path).select(
        "doc_id", "n_pieces", "piece_ids", F.sha2("text", 256).alias("decoded_sha256")
    )
