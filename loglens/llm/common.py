"""Helpers shared by the corpus operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.tables import scratch_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, name: str, free_shuffles: bool = False, **options) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage with files that survive lost executors, computes the
    rows once for several readers, and gives Catalyst the true size: it then
    broadcasts the table only if it is small, and otherwise plans a sort-merge
    join whose hot partitions adaptive execution can split. With
    ``free_shuffles``, executors delete what they shuffled for it as soon as it is written.
    ``options`` go to the writer.
    """
    conf = df.sparkSession.conf
    path = scratch_dir(df.sparkSession, name)
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, free_shuffles or before == "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``flags`` over each run ``offsets[i]:offsets[i + 1]``; empty runs give 0."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.float64 if flags.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
