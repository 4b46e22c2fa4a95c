"""Exact counts of 64-bit keys over a whole corpus, handed back to those who asked.

Documents are dealt into blocks. Every block sends each of its keys once, with
its own count, to the shard that owns that range of keys; the shard adds up and
answers each block with the totals, in the block's order. A key that every text
has costs one entry a block, so frequent keys make no shard hot, and no task
holds more than one block or one shard. Keys travel as packed arrays.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import by_bytes

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """Bytes of 64-bit integers by significance, so that leading zeros compress."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(np.uint64)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def in_blocks(docs: DataFrame, size: int, column: str = "text") -> DataFrame:
    """Add ``block``: documents dealt by their id (text, where there is none) into blocks of about ``BLOCK_BYTES``."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(column))
    return docs.withColumn("block", F.pmod(key, F.lit(math.ceil(size / BLOCK_BYTES) or 1)))


#: Parquet options for rows of megabytes: readers hold a row group at once.
FEW_ROWS = {"parquet.block.size": BLOCK_BYTES, "parquet.page.size.row.check.min": 1}


def packed_blocks(docs: DataFrame) -> DataFrame:
    """Pack the documents of each task, in their order, into blocks of about ``BLOCK_BYTES`` of ``text``, without a shuffle.

    Returns ``block``, ``size`` (bytes of text) and ``rows`` (a compressed Arrow
    stream of the documents). Write the result with ``FEW_ROWS`` before use: blocks are numbered by the task that makes them.
    """

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        held, size, made = [], 0, 0

        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as stream:
                for part in held:
                    stream.write_batch(part)
            return pa.record_batch([[first + made], [size], pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "size", "rows"])

        for part in by_bytes(batches, "text", BLOCK_BYTES):
            more = pc.sum(pc.binary_length(part["text"])).as_py() or 0
            if held and size + more > BLOCK_BYTES:
                yield packed()
                held, size, made = [], 0, made + 1
            held.append(part)
            size += more
        if held:
            yield packed()

    return docs.mapInArrow(pack_rows, "block long, size long, rows binary")


def shards(size: int) -> int:
    return math.ceil(size / SHARD_BYTES) or 1


def by_shard(keys: np.ndarray, weights: np.ndarray, n: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Cut sorted ``keys`` where the owning shard changes."""
    owner = (keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(keys)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(owner[a]), pack_sorted(keys[a:b]), pack(weights[a:b])


ASKED = "shard long, block long, keys binary, counts binary"


def questions(block: int, keys: np.ndarray, weights: np.ndarray, n: int) -> pa.Table:
    """A block's sorted distinct ``keys`` and its own count of each, by the shard that owns them."""
    rows = [(s, block, k, w) for s, k, w in by_shard(keys, weights, n)]
    return pa.table(list(map(list, zip(*rows))) or [[]] * 4, schema=pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def answer(asked: DataFrame, mark: bool = False) -> DataFrame:
    """Add up the :func:`questions` of all blocks and answer each of them.

    With ``mark``, an answer also tells whether other blocks asked for the key, and
    whether this is the first block that counted it, which one block is for every
    counted key; read it with :func:`total`, :func:`is_shared` and :func:`is_first`.
    Such answers have few different values, so they are compressed.
    """
    packed = (lambda x: zstandard.compress(pack(x))) if mark else pack

    def add_up(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("block")
        asked = [unpack_sorted(x.as_buffer()) for x in shard["keys"]]
        counts = np.concatenate([unpack(x.as_buffer()) for x in shard["counts"]])
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(place, weights=counts)[place].astype(np.uint64)
        if mark:
            counted = np.flatnonzero(counts)
            sums = sums * np.uint64(4) + np.uint64(2) * (np.bincount(place)[place] > 1)
            sums[counted[np.unique(place[counted], return_index=True)[1]]] += np.uint64(1)
        parts = np.split(sums, np.cumsum([len(x) for x in asked])[:-1])
        return pa.table([shard["block"], shard["shard"], pa.array([packed(x) for x in parts], pa.binary())], names=["block", "shard", "totals"])

    return asked.groupBy("shard").applyInArrow(add_up, "block long, shard long, totals binary")


def total(marked: np.ndarray) -> np.ndarray:
    return marked >> np.uint64(2)


def is_shared(marked: np.ndarray) -> np.ndarray:
    return marked & np.uint64(2) > 0


def is_first(marked: np.ndarray) -> np.ndarray:
    return marked & np.uint64(1) > 0


def totals(blocked: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], n: int) -> DataFrame:
    """Answer every block's keys with their sums over all blocks.

    ``keys_of`` gives a block's sorted distinct keys and its own count of each.
    The answers ``(block, shard, totals)``, joined in the order of ``shard``,
    stand in the order of those keys; see :func:`answers`.
    """
    asked = blocked.groupBy("block").applyInArrow(lambda block: questions(block["block"][0].as_py(), *keys_of(block), n), ASKED)
    return answer(asked)


def answers(table: pa.Table, marked: bool = False) -> np.ndarray:
    """A block's totals, in the order of its sorted keys; ``marked`` as :func:`answer` was."""
    read = (lambda x: unpack(zstandard.decompress(x))) if marked else unpack
    parts = sorted(zip(table["shard"].to_pylist(), table["totals"]), key=lambda x: x[0])
    return np.concatenate([read(x.as_buffer()) for _, x in parts]) if parts else np.empty(0, np.uint64)
