"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import chunks

MARK = "▁"  # stands for a space in pieces
TABLE_ENTRIES = 400_000
LONGEST_KEPT = 64


class ChunkTable(dict):
    """Ids of each distinct marked word (its markers and what follows up to the
    next marker), as int32 bytes, segmented when first met.

    Where no piece goes on past the start of a marker, merges never cross it, so
    the ids of a text are those of its marked words in a row. A vocabulary with
    such a piece gets whole texts as its only chunks. The table starts afresh
    once it holds ``TABLE_ENTRIES``, which bounds a worker's memory."""

    def __init__(self, model_path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        self.pattern = re.compile(".+" if crossing else f"{MARK}+[^{MARK}]*", re.DOTALL)

    def __missing__(self, chunk: str) -> bytes:
        # The library puts one marker in front by itself, but leaves an empty text empty.
        ids = self.model.encode(chunk[1:]) if len(chunk) > 1 else [self.model.piece_to_id(MARK)]
        found = np.array(ids, np.int32).tobytes()
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= TABLE_ENTRIES:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        marked = MARK + text.replace(" ", MARK) if text else ""
        return np.frombuffer(b"".join(map(self.__getitem__, self.pattern.findall(marked))), np.int32)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text",
                 ids: str = "ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with the SentencePiece ids of each whole text (no begin or end
    ids) in ``ids`` and the text that these ids decode to in ``decoded``.

    Null and empty texts get no ids and decode to the empty text. Other columns
    stay as they are; one named like an output column is replaced. No row is
    shuffled: every task keeps its own table of distinct marked words."""
    kept = docs.drop(ids, decoded)
    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids), F.lit("").alias(decoded)).schema

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_path)
        for batch in chunks(batches, text):
            found = [table.encode(x) for x in batch.column(text).to_pylist()]
            borders = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
            texts = pa.array(table.model.decode([x.tolist() for x in found]), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(borders), flat), texts],
                names=[*batch.schema.names, ids, decoded])

    return kept.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document the number of its ids, and digests of the ids and of the
    decoded text, by which two runs or tokenizers can be compared.
    ``model_path`` defaults to the 32k model in the folder ``TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(docs.select("doc_id", "text"), model_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
