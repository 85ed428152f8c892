"""SentencePiece encoding and decoding of whole texts.

No piece of a whitespace-splitting model crosses from a word into the next
white-space marker, so a text can be cut before every run of markers and each
marked word segmented by itself. Natural text repeats its words, so each task
keeps a table of the distinct marked words it has met with their ids, segments
only new ones, and joins the ids back by position. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm import tables

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: A run of white-space markers and the word behind it.
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
#: Distinct words a task keeps before it starts a new table, which bounds its memory.
TABLE_WORDS = 600_000
#: Characters whose words are looked up together.
SLICE_CHARS = 1_000_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class WordTable:
    """Ids of marked words, each segmented once, as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor()
        self.processor.LoadFromSerializedProto(model)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("pieces of this model cross white space; words can't be segmented by themselves")
        self.begin = np.array([self.processor.bos_id()], "<u4").tobytes()
        self.end = np.array([self.processor.eos_id()], "<u4").tobytes()
        # A single marker at the end of a text is a piece, though an empty text has none.
        marker = np.array([self.processor.piece_to_id(MARKER)], "<u4").tobytes()
        self.last_marker = {" ": marker, MARKER: marker}
        self.ids = dict(self.last_marker)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text. New words of many texts are segmented in one call."""
        for some in _slices(texts):
            # The model puts one marker before a text; the space added here stands for it.
            words = [MARKED_WORD.findall(" " + text) if text else [] for text in some]
            distinct = set(chain.from_iterable(words))
            if len(self.ids) + len(distinct) > TABLE_WORDS:
                self.ids = dict(self.last_marker)
            new = [word for word in distinct if word not in self.ids]
            segmented = self.processor.encode([word[1:] for word in new], num_threads=1)
            self.ids.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in segmented)))
            for own in words:
                yield b"".join([self.begin, *map(self.ids.__getitem__, own), self.end])

    def decode(self, packed: Iterable[bytes]) -> Iterator[str]:
        return (self.processor.decode(np.frombuffer(ids, "<u4").tolist()) for ids in packed)


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``SLICE_CHARS`` characters."""
    some, chars = [], 0
    for text in texts:
        some.append(text)
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield some
            some, chars = [], 0
    yield some


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, method: str, model_path: str | None) -> DataFrame:
    """``df`` with the column ``name``: ``source`` put through a method of :class:`WordTable`."""
    model = df.sparkSession.sparkContext.broadcast(Path(model_path or default_model()).read_bytes())
    arrow = pa.binary() if isinstance(kind, T.BinaryType) else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(WordTable(model.value), method)
        for batch in batches:
            done = pa.array(apply(value.as_py() for value in batch.column(source)), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, done], [*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, kind)]))


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole text between begin and end
    id, packed as little-endian unsigned 32-bit integers. A null or empty text
    gives these two ids alone; repeated rows stay repeated."""
    return _with_column(tables.texts(docs), "text", "ids", T.BinaryType(), "encode", model_path).select("doc_id", "ids")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the packed ``ids`` stand for."""
    return _with_column(encoded.select("doc_id", "ids"), "ids", "text", T.StringType(), "decode", model_path)


def round_trip_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded
    from them, by which copies of an encoded corpus can be compared."""
    return decode(encode(docs, model_path), model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`round_trip_digests` of every document."""
    return round_trip_digests(tables.read(spark, base_dir, "documents"))
