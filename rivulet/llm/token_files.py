"""Token ids as compact binary files for training loaders.

Documents are written in ascending id order, in blocks of many documents. A block lists its token
ids by falling frequency, and stores each token as its rank in that list, so that the commonest 256
take one byte. Ranks are coded in one to four whole bytes; the byte counts, less one, stand apart
as two bits each (four to a control byte), which lets numpy find all tokens of a block at once
from a table over the 256 control values.

The files are Parquet, one row per block, so any store that Spark reaches can hold them and a
repeated task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from rivulet.llm.byte_bpe import codec
from rivulet.llm.wordhash import slices

# A block is closed once it has this many tokens; a longer document is not split.
BLOCK_TOKENS = 2_000_000
# A writing task has one Python worker only, so that more words can be remembered.
CACHE_WORDS = 1_200_000

# Byte counts of the four values that each control byte describes.
CONTROL_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
SIZE_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF).astype(np.uint8)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[: len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    raw = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[np.arange(4) < sizes[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    sizes = CONTROL_SIZES[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    starts = np.cumsum(sizes) - sizes
    padded = np.frombuffer(data + bytes(4), dtype=np.uint8)
    # Four bytes from every position; those of the next value are masked away.
    words = np.ndarray((len(padded) - 3,), dtype="<u4", buffer=padded, strides=(1,))
    return words[starts] & SIZE_MASKS[sizes]


def write_token_files(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode each text, append ``end_id``, and write all documents to a new ``folder`` in id order.

    A null text counts as empty: only the end token is written for it. Null ids come first, and rows
    that share an id follow one another. Other columns are not written.
    """
    table = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    id_type = docs.schema[id_col].dataType
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id")
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, before = codec(table.value, CACHE_WORDS), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), dtype="<u4")
            times = np.bincount(tokens)
            by_rank = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
            rank = np.zeros(len(times), dtype=np.uint32)
            rank[by_rank] = np.arange(len(by_rank))
            control, data = pack(rank[tokens])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(tokens)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays(doc_ids)),
                    pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int32())),
                    pa.array([by_rank.astype("<u4").tobytes()]), pa.array([control]), pa.array([data]),
                ],
                names=BLOCK_COLUMNS,
            )

        for batch in slices(batches, "text"):
            encoded = [ids + end for ids in own.encode([t or "" for t in batch.column("text").to_pylist()])]
            doc_ids.append(batch.column("id"))
            texts += encoded
            size += sum(map(len, encoded)) // 4
            if size >= BLOCK_TOKENS:
                yield block()
                before += size
                doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    kinds = (IntegerType(), LongType(), LongType(), ArrayType(id_type), ArrayType(IntegerType()), BinaryType(), BinaryType(), BinaryType())
    schema = StructType()
    for name, kind in zip(BLOCK_COLUMNS, kinds):
        schema = schema.add(name, kind)
    ordered.mapInArrow(run, schema).write.parquet(folder)


# part: place of the block's file in the order; before: tokens of the same part ahead of the block.
BLOCK_COLUMNS = ["part", "before", "tokens", "doc_ids", "lengths", "by_rank", "control", "data"]


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents in a folder of token files.

    Returns one row per document: the id, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers in one binary value).
    """
    blocks = spark.read.parquet(folder)
    # One row per written file part, at most as many as the writing job had shuffle partitions.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    ahead = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    located = blocks.join(F.broadcast(parts.select("part", ahead.alias("ahead"))), "part")
    located = located.select(*BLOCK_COLUMNS[3:], (F.col("before") + F.col("ahead")).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, by_rank, control, data, start = (c[row] for c in batch.columns)
                sizes = lengths.values.to_numpy()
                ranks = unpack(control.as_py(), data.as_py(), int(sizes.sum()))
                raw = np.frombuffer(by_rank.as_py(), dtype="<u4")[ranks].tobytes()
                ends = np.cumsum(sizes.astype(np.int64))
                starts = ends - sizes
                for a in range(0, len(sizes), 1_000):
                    cut = slice(a, a + 1_000)
                    ids = [raw[4 * s : 4 * e] for s, e in zip(starts[cut].tolist(), ends[cut].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.values[cut], pa.array(starts[cut] + start.as_py()), pa.array(sizes[cut], pa.int64()), pa.array(ids, pa.binary())],
                        names=["id", "start", "n_tokens", "ids"],
                    )

    id_type = blocks.schema["doc_ids"].dataType.elementType
    out = StructType().add("id", id_type).add("start", LongType()).add("n_tokens", LongType()).add("ids", BinaryType())
    return located.mapInArrow(run, out).withColumnRenamed("id", id_col)
