"""How many tokens a text has, without keeping the tokens."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 20_000
BATCH_BYTES = 1 << 20
LIMIT = 512  # tokens of one training sequence

# A byte-level tokenizer first splits a text into words, each with at most one
# space in front. So none goes on from another character into white space, nor
# from a Chinese or Japanese letter into a comma or full stop.
BORDER = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[ぁ-ゖァ-ヺ一-龥])[、。，]")

Lengths = Callable[[list[str]], list[int]]


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at the first border after each ``most`` characters."""
    start = 0
    while start < len(text):
        border = BORDER.search(text, start + most)
        stop = border.start() if border else len(text)
        yield text[start:stop]
        start = stop


def splits_at_borders(tokenizer: dict) -> bool:
    """Whether a tokenizer (as its JSON file describes it) never joins what
    ``pieces`` cuts apart."""
    words = tokenizer.get("pre_tokenizer") or {}
    added = tokenizer.get("added_tokens") or []
    return (words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
            and not tokenizer.get("normalizer") and not tokenizer.get("post_processor")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or BORDER.search(t["content"]) for t in added))


def load(path: str) -> tuple[Lengths, bool]:
    """Token counts of a list of texts by the tokenizer in ``path``, and whether
    long texts may be cut into ``pieces``."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
            splits_at_borders(json.loads(tokenizer.to_str())))


def balanced(texts: Iterable[str | None], cut: bool) -> Iterator[tuple[list[int], list[str]]]:
    """Texts, long ones in pieces, in lists of about ``BATCH_BYTES``, each with
    the places of the texts that its pieces come from."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text or "") if cut else [text or ""]:
            rows.append(row)
            held.append(piece)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                yield rows, held
                rows, held, size = [], [], 0
    if held:
        yield rows, held


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of each whole text, without begin, end or other added
    tokens; 0 for null and empty texts. The string of a special token inside a
    text counts as the tokenizer's default has it.

    ``path`` names a ``.json`` file for the tokenizers library or a ``.model``
    file for sentencepiece, which every executor can open."""
    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, cut = load(path)
        for column in columns:
            found = np.zeros(len(column), np.int64)
            for rows, held in balanced((x.as_py() for x in column), cut):
                np.add.at(found, rows, lengths(held))
            yield pa.array(found)

    return count(text)


def count_report(docs: DataFrame, path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Per document its bytes, its tokens, and whether these are over ``limit``.

    Each row stands for itself, so repeated rows and null ids stay; an empty
    table gives an empty result, and columns besides doc_id and text are left
    out. ``path`` defaults to the byte-level 50k vocabulary in the folder
    ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
