"""SentencePiece encoding with a table of distinct chunks.

Spaces become markers, and in most models no piece holds a marker after another character. Text can then be cut
before each run of markers, and every cut part ("chunk": a word with the spaces before it) has the same ids wherever
it stands. Each task segments a distinct chunk once, keeps its ids in a table, and joins them back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from barwise.llm.frames import keyed_text, lists, schema_with, slices, table

MARKER = "▁"
CHUNK = re.compile(" *[^ ]+| +")
#: Chunks held by one task before it starts a new table; about 25 MB.
TABLE_CHUNKS = 100_000


def load_model(model_path: str):
    """Open a model file and make sure that its pieces keep to one chunk."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size())) if MARKER in p.lstrip(MARKER)]
    if crossing or model.encode("a  b") == model.encode("a b"):
        raise ValueError("this model joins or drops spaces, so its texts can't be cut at spaces")
    return model


class ChunkTable(dict):
    """Row numbers by chunk. An unknown chunk gets the next row; ``learn`` segments all new ones together."""

    def __init__(self, model):
        super().__init__()
        self.model, self.new = model, []
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = row = len(self)
        return row

    def learn(self) -> None:
        # The model itself puts one marker before any text that isn't empty.
        marker = [self.model.piece_to_id(MARKER)]
        found = [ids or marker for ids in self.model.encode([chunk[1:] for chunk in self.new], num_threads=1)] if self.new else []
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())])
        self.new = []

    def joined(self, rows: np.ndarray) -> np.ndarray:
        """The ids of these chunks, one after the other."""
        n = self.sizes[rows]
        return self.ids[np.repeat(self.starts[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def chunks(text: str) -> list[str]:
    """The text's chunks; joined, they are the text with spaces for markers and one more space in front."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    return CHUNK.findall(f" {text}")


def _encode(batches: Iterator[pa.RecordBatch], model_path: str, end_id: bool) -> Iterator[pa.RecordBatch]:
    model = load_model(model_path)
    known = ChunkTable(model)
    end = np.array([model.eos_id()] * end_id, np.int32)
    for batch in slices(batches):
        if len(known) > TABLE_CHUNKS:
            known = ChunkTable(model)
        rows = [np.fromiter(map(known.__getitem__, chunks(text)), np.int64) for text in batch.column("text").to_pylist()]
        known.learn()
        ids = [x for row in rows for x in (known.joined(row), end)]
        values = np.concatenate(ids) if ids else end
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists(values, [len(a) + len(end) for a in ids[::2]], pa.int32())], ["id", "ids"])


def piece_texts(model) -> np.ndarray:
    """What each id stands for in UTF-8; None for the unknown piece, which has no text of its own."""
    found = np.empty(model.vocab_size(), object)
    for i in range(len(found)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found[i] = bytes([int(piece[3:5], 16)])
        elif not model.is_unknown(i):
            found[i] = b"" if model.is_control(i) else piece.replace(MARKER, " ").encode()
    return found


def _decode(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    model = load_model(model_path)
    known = piece_texts(model)

    def text_of(ids: np.ndarray) -> str:
        try:
            return b"".join(known[ids]).decode().removeprefix(" ")
        except (TypeError, UnicodeDecodeError):  # an unknown piece, or bytes that are no text: the model has rules for them
            return model.decode(ids.tolist())

    for batch in slices(batches, "ids"):
        column = batch.column("ids")
        values = column.values.to_numpy()
        ends = column.offsets.to_numpy()
        texts = [text_of(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: bool = True) -> DataFrame:
    """``id`` and ``ids``, the piece ids of the whole text, one row per row of ``docs``.

    A null or empty text has the end id alone. Repeated rows and null ids come back as they are.
    """
    source = keyed_text(docs, id_col, text_col)
    return source.mapInArrow(lambda it: _encode(it, model_path, end_id), schema_with(source, StructField("ids", ArrayType(IntegerType()))))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that the model reads out of ``ids``; null ids give an empty text."""
    source = encoded.select("id", "ids")
    return source.mapInArrow(lambda it: _decode(it, model_path), schema_with(source, source.schema["ids"], StructField("decoded", StringType())))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of the text decoded from them."""
    path = model_path or default_model()
    both = decode(encode(table(spark, data_dir, "documents"), path), path)
    return both.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
