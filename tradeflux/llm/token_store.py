"""Token ids of documents on disk, compressed one by one with a shared dictionary.

Short documents compress badly alone and slowly to reach when compressed together. Here
a zstandard dictionary, trained on the id arrays of a bounded sample, gives each
document the context it lacks, and each is compressed separately.

A store is a folder with two Parquet tables:

* ``dictionary``: one row, ``dictionary_hash`` (SHA-256) and ``dictionary``;
* ``blocks``: runs of documents in ascending ``doc_id`` order (nulls first). ``frames`` is
  their zstandard frames in a row, ``offsets`` the end of each within it, ``doc_ids`` and
  ``n_tokens`` describe them. ``start`` is the number of tokens before the block in its
  ``part``, ``n`` its own. ``first_id`` and ``last_id`` let Parquet skip blocks;
  ``dictionary_hash`` names the dictionary needed.

Frames hold ids as little-endian unsigned 32-bit integers. Spark writes the tables, so a
lost task is redone and leaves nothing behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflux.llm.word_bpe import ID_TYPE, encoder, slices

BLOCK_SCHEMA = (
    "part int, start long, n long, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, "
    "offsets array<long>, frames binary, dictionary_hash string"
)
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, tokenizer_json: str, sample_rows: int = 2000, size: int = 64 * 1024) -> bytes:
    """A zstandard dictionary from the ids of at most ``sample_rows`` documents, 4,000 characters of each.

    Only the size of a store depends on it. Too little text gives an empty dictionary.
    """
    rows = docs.select(F.substring("text", 1, 4000).alias("text")).where("text != ''").limit(sample_rows).collect()
    try:
        return zstandard.train_dictionary(size, encoder(tokenizer_json).encode([r["text"] for r in rows])).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_store(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, block_bytes: int = 1 << 20) -> None:
    """Encode every document, with ``end_id`` after it, into a new store at ``path``.

    A null text is an empty one. Rows that share a ``doc_id`` are all kept, in the order
    of a hash of their texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_json)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary_hash string, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value[0]).encode
        compressor = zstandard.ZstdCompressor(level=3, **_compression(shared.value[1]))
        part, start = TaskContext.get().partitionId(), 0
        ids, lengths, ends, frames = [], [], [], bytearray()

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None] or [None]
            row = [part, start, sum(lengths), known[0], known[-1], ids, lengths, ends, bytes(frames), digest]
            kinds = [pa.int32(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 3, pa.binary(), pa.string()]
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            batch_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, some in slices(texts):
                for doc_id, tokens in zip(batch_ids[first : first + len(some)], encode(some), strict=True):
                    frames += compressor.compress(tokens + end)
                    ids.append(doc_id)
                    lengths.append(len(tokens) // ID_TYPE.itemsize + 1)
                    ends.append(len(frames))
                    if len(frames) >= block_bytes:
                        yield block()
                        start += sum(lengths)
                        ids, lengths, ends, frames = [], [], [], bytearray()
        if ids:
            yield block()

    # Sorting before encoding: the sampling for the ranges then reads texts but encodes none.
    order = ["doc_id", "_tie"]
    (
        docs.withColumn("_tie", F.xxhash64("text"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInArrow(compress, BLOCK_SCHEMA)
        .write.parquet(f"{path}/blocks")
    )


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["dictionary_hash"], bytes(row["dictionary"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of tokens of all documents before it.
    """
    digest, dictionary = _dictionary(spark, path)
    shared = spark.sparkContext.broadcast(dictionary)
    blocks = spark.read.parquet(f"{path}/blocks")

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_compression(shared.value))
        names = ["doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError("the block was written with another dictionary")
                frames, ends = memoryview(row["frames"]), row["offsets"]
                ids = [decompressor.decompress(frames[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
                starts = row["start"] + np.cumsum([0, *row["n_tokens"][:-1]])
                columns = [pa.array(c, pa.int64()) for c in (row["doc_ids"], starts, row["n_tokens"])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names)

    # One row per part; a store has as many parts as the write had tasks.
    ends = blocks.groupBy("part").agg(F.max(F.col("start") + F.col("n")).alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ends.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (
        blocks.join(F.broadcast(parts), "part")
        .select(
            (F.col("start") + F.col("_before")).alias("start"), "doc_ids", "n_tokens", "offsets", "frames", "dictionary_hash"
        )
        .mapInArrow(decompress, TOKEN_SCHEMA)
    )


def find_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents with this id: reads the blocks that may hold them, decompresses only their frames."""
    _, dictionary = _dictionary(spark, path)
    decompressor = zstandard.ZstdDecompressor(**_compression(dictionary))
    place = F.expr(f"filter(sequence(0, size(doc_ids) - 1), i -> doc_ids[i] = {int(doc_id)})")
    frame = F.expr("substring(frames, if(i = 0, 0, offsets[i - 1]) + 1, offsets[i] - if(i = 0, 0, offsets[i - 1]))")
    rows = (
        spark.read.parquet(f"{path}/blocks")
        .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
        .select("frames", "offsets", F.explode(place).alias("i"))
        .select(frame.alias("frame"))
        .collect()
    )
    return [np.frombuffer(decompressor.decompress(bytes(r["frame"])), dtype=ID_TYPE) for r in rows]
