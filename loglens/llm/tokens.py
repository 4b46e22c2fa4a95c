"""Token ids and token counts of whole texts, from batches encoded in Arrow functions.

A byte-level tokenizer never joins a word to the single space before the next
one. Texts are cut at such safe boundaries, equal pieces of a batch are encoded
once, and the pieces to encode are gathered into strings of even size. The
result equals encoding every whole text by itself.
"""

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import by_bytes, per_document
from loglens.llm.words import Texts

BATCH_BYTES = 8 << 20
STRING_BYTES = 32 << 10
#: A worker forgets its pieces once they take so much memory, counting PIECE_BYTES for each beside its text.
KNOWN_BYTES = 128 << 20
PIECE_BYTES = 200

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True


def blank_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of white space; of characters beyond ASCII, all that may be white space count as such."""
    blank = _BLANK[data]
    wide = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(wide):
        second = data[np.minimum(wide + 1, len(data) - 1)]
        lead = data[wide]
        two = wide[(lead == 0xC2) & ((second == 0x85) | (second == 0xA0))]
        three = wide[(lead == 0xE1) & ((second == 0x9A) | (second == 0xA0)) | (lead == 0xE2) & (second <= 0x81) | (lead == 0xE3) & (second == 0x80)]
        for at, size in ((two, 2), (three, 3)):
            for k in range(size):
                blank[at + k] = True
    return blank


class PieceEncoder:
    """Encodes batches of texts with a ``tokenizers`` file, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spaced(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of pieces that each start with their only space and end in a visible character."""
        sizes = ends - starts
        source = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        joined = data[source].tobytes()
        ends = np.cumsum(sizes)
        cuts = np.unique(np.searchsorted(ends, np.arange(STRING_BYTES, len(joined) + STRING_BYTES, STRING_BYTES)).clip(max=len(ends) - 1))
        bounds = [0, *ends[cuts].tolist()]
        ids = np.array([i for part in self.encode([joined[a:b].decode() for a, b in zip(bounds, bounds[1:])]) for i in part], np.uint32)
        first = np.flatnonzero(self.opens[ids])
        if len(first) != len(sizes):
            raise ValueError("the tokenizer joins words across spaces; only byte-level tokenizers are supported")
        return ids, np.diff(first, append=len(ids))

    def learn(self, pieces: pa.Array) -> None:
        """Encode pieces that aren't known yet and keep their ids."""
        distinct = Texts.of(pieces)
        starts, ends = distinct.offsets[:-1], distinct.offsets[1:]
        regular = (distinct.data[starts.clip(max=len(distinct.data) - 1)] == 0x20) & (per_document(distinct.data == 0x20, distinct.offsets) == 1)
        regular &= ~blank_bytes(distinct.data)[ends - 1]
        odd = np.flatnonzero(~regular)
        odd_ids = self.encode(pieces.take(pa.array(odd)).to_pylist()) if len(odd) else []
        lengths = np.zeros(len(starts), np.int64)
        lengths[odd] = [len(x) for x in odd_ids]
        ids = np.array([i for x in odd_ids for i in x], np.uint32)
        order = odd
        if regular.any():
            more, lengths[regular] = self.spaced(distinct.data, starts[regular], ends[regular])
            ids, order = np.concatenate([ids, more]), np.concatenate([odd, np.flatnonzero(regular)])
        begin = np.empty(len(starts), np.int64)
        begin[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate([self.ids, ids])
        self.begin = np.concatenate([self.begin, begin])
        self.length = np.concatenate([self.length, lengths])
        for piece in pieces.to_pylist():
            self.known[piece] = len(self.known)
        self.held += len(distinct.data) + PIECE_BYTES * len(pieces)

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids = np.empty(0, np.uint32)
        self.begin, self.length = np.empty(0, np.int64), np.empty(0, np.int64)

    def batch(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Texts as numbers of known pieces (see ``ids``, ``begin``, ``length``), with each text's range in the second array."""
        texts = Texts.of(column)
        data, n = texts.data, len(texts.data)
        if not n:
            return np.empty(0, np.int64), np.zeros(len(texts.offsets), np.int64)
        blank = np.ones(n + 2, bool)
        blank[1:-1] = blank_bytes(data)
        cut = np.zeros(n + 1, bool)
        cut[:-1] = (data == 0x20) & ~blank[:-2] & ~blank[2:]
        cut[texts.offsets] = True
        bounds = np.flatnonzero(cut)
        # One row for each piece, over the batch's own bytes.
        coded = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        if self.held > KNOWN_BYTES:
            self.forget()
        number = np.array([self.known.get(x, -1) for x in coded.dictionary.to_pylist()], np.int64)
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = len(self.known) + np.arange(len(new))
            self.learn(coded.dictionary.take(pa.array(new)))
        return number[coded.indices.to_numpy()], np.searchsorted(bounds, texts.offsets)


@functools.lru_cache(maxsize=1)
def encoder_of(path: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). A null text counts as empty: 0 tokens.
    Repeated rows stay, other columns are not read, an empty table gives no
    rows. ``tokenizer`` is the path of a byte-level ``tokenizers`` file that
    every executor can open; only lengths leave the Arrow function.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            pieces, offsets = encoder.batch(batch["text"])
            n = per_document(encoder.length[pieces], offsets)
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(n, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
