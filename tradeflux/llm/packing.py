"""Training sequences of power-of-two lengths, none of which crosses a document.

A document of n tokens is cut at the binary digits of n: as many full pieces of the
longest length as fit, then one piece for each digit 1 of the rest, longest first.
Each piece is a sequence. All sequences of a bucket have the same length, so batches
need no padding, and no token attends to another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflux.llm.word_bpe import ID_TYPE, encoder, slices

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def binary_pieces(n_tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces: powers of two up to ``longest``, in falling order."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, bucket, sequence_id, offset``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, ``start`` is the
    number of the document's tokens before them, ``doc_tokens`` their total with the
    closing ``end_id``. ``bucket`` is the base-2 logarithm of ``length``; ``offset`` is
    always 0. ``sequence_id`` is unique within one evaluation.

    A null or empty text gives one sequence, the ``end_id`` alone. Repeated rows are
    packed each time; columns other than ``doc_id`` and ``text`` are ignored. Nothing is
    shuffled: each task packs the documents that it reads.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            # Texts leave their batch a few at a time.
            ids, texts = batch.column(0).to_pylist(), (t.as_py() or "" for t in batch.column(1))
            for first, some in slices(texts, 1_000_000):  # ids take more room than letters
                rows = []
                for doc_id, tokens in zip(ids[first : first + len(some)], encode(some), strict=True):
                    tokens, at = tokens + end, 0
                    total = len(tokens) // ID_TYPE.itemsize
                    for length in binary_pieces(total, longest):
                        piece = tokens[at * ID_TYPE.itemsize : (at + length) * ID_TYPE.itemsize]
                        rows.append((doc_id, at, length, piece, total))
                        at += length
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(cut, PIECE_SCHEMA)
        .withColumn("bucket", F.log2("length").cast("int"))
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as Parquet, one subfolder ``bucket=k`` for each length 2**k."""
    sequences.write.partitionBy("bucket").parquet(path)
