"""Language-model scores from a weighted backoff automaton over words.

A state is the last words read, up to one less than the order. It has an arc for
every word seen after them in training, and a failure arc to the state without
the oldest word; the root has an arc for every word. Counts are discounted, and
the failure arc carries what the discount took from the state's arcs, so the
probabilities after each state add up to one. The automaton of a whole corpus
fits no task: each block of documents asks for the counts of the states and arcs
that its own texts pass, and builds those.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm import counts
from loglens.llm.common import materialise, per_document
from loglens.llm.words import LOWER, Texts, find_words, mix, span_hashes

#: Words of the longest runs counted.
ORDER = 3
END, START = np.uint64(1), np.uint64(2)
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text between a start and an end token, and each text's range."""
    texts = Texts.of(column)
    words = find_words(texts)
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    out = np.zeros(offsets[-1], np.uint64)
    out[offsets[:-1]], out[offsets[1:] - 1] = START, END
    inside = np.ones(len(out), bool)
    inside[offsets[:-1]] = inside[offsets[1:] - 1] = False
    out[inside] = span_hashes(LOWER[texts.data], words.starts, words.ends)
    return out, offsets


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``keys`` and each key's place among them, like ``numpy.unique`` in a third of its time.

    Keys are sorted along with their position, which takes the place of their lowest bits.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any() or len(keys) >> 32:
        # Some keys differ in their lowest bits alone.
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


class Block:
    """Runs of tokens in a block of documents.

    For runs of k tokens, ``ends[k]`` holds where they end, ``keys[k]`` the
    distinct ones, ``runs[k]`` each one's place there, and ``weights[k]`` how often
    training texts have them. ``states[k]`` is the place in ``keys[k - 1]`` of the run without its last token.
    """

    def __init__(self, packed: pa.Scalar, lengths: range):
        self.rows = pa.ipc.open_stream(packed.as_buffer()).read_all()
        read, self.offsets = tokens(self.rows["text"])
        depth = np.arange(len(read)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))
        training = np.repeat(~self.rows["held_out"].to_numpy(), np.diff(self.offsets))
        self.ends, self.keys, self.runs, self.weights, self.states = {}, {}, {}, {}, {}
        run = read
        for k in range(1, lengths.stop):
            if k > 1:
                run = np.concatenate((run[:1], mix(run[:-1] * _PAIR + read[1:])))
            if k in lengths:
                ends = self.ends[k] = np.flatnonzero(depth >= k - 1)
                self.keys[k], self.runs[k] = distinct(run[ends])
                self.weights[k] = np.bincount(self.runs[k], weights=training[ends], minlength=len(self.keys[k])).astype(np.uint64)
            if k - 1 in self.runs:
                at = np.zeros(len(read), np.int64)
                at[self.ends[k - 1]] = self.runs[k - 1]
                self.states[k] = at[self.ends[k] - 1]
        self.words = np.flatnonzero(depth > 0)


class Counted:
    """A block of documents with the corpus's totals of its runs, by their length."""

    def __init__(self, block: pa.Table, answer: pa.Table, order: int):
        self.block = Block(block["rows"][0], range(1, order + 1))
        asked = answer["asked"].combine_chunks()
        self.answers = [counts.answers(answer.filter(pc.equal(asked, k)), marked=k > 0) for k in range(order + 1)]
        self.totals = {k: counts.total(self.answers[k]) for k in self.block.keys}
        self.own_arcs, self.sums = {}, []
        for k, runs in self.block.runs.items():
            # Only one block counts a run as a new one.
            mine = counts.is_first(self.answers[k])
            if k == 1:
                # No text's start is read as a word.
                mine &= self.block.keys[1] != START
                self.sums += [self.totals[1][mine].sum(), mine.sum()]
            else:
                state = np.zeros(len(mine), np.int64)
                state[runs] = self.block.states[k]
                self.own_arcs[k - 1] = np.bincount(state[mine], minlength=len(self.block.keys[k - 1]))
                self.sums += [(self.totals[k][mine] == n).sum() for n in (1, 2)]
        # A state that no other block has keeps its arcs here, and one visited once has one arc.
        self.shared = {k: np.flatnonzero(counts.is_shared(self.answers[k]) & (self.totals[k] > 1)) for k in self.own_arcs}
        keys = np.concatenate((mix(np.arange(2 * order, dtype=np.uint64) + _PAIR), *(self.block.keys[k][at] for k, at in self.shared.items())))
        self.order = np.argsort(keys)
        self.asked = keys[self.order]

    def asked_counts(self) -> np.ndarray:
        """This block's part of the ``asked`` counts: sums over the corpus, then arcs of shared states.

        The sums are training tokens and distinct ones, then for each longer run length the runs seen once and twice.
        """
        return np.concatenate((np.array(self.sums, np.uint64), *(self.own_arcs[k][at].astype(np.uint64) for k, at in self.shared.items())))[self.order]

    def arcs(self) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Sums over the corpus, and the number of arcs of each state by its length."""
        known = np.empty(len(self.order))
        known[self.order] = self.answers[0]
        sums, *parts = np.split(known, np.cumsum([len(self.sums), *map(len, self.shared.values())])[:-1])
        arcs = {k: np.where(self.totals[k] == 1, 1.0, own) for k, own in self.own_arcs.items()}
        for (k, at), part in zip(self.shared.items(), parts):
            arcs[k][at] = part
        return sums, arcs


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score every whole text, learning from the documents that aren't ``held_out``.

    Texts are lower-cased (A-Z) words and one end token; a word's probability
    depends on up to ``order - 1`` tokens before it. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with single words,
    smoothed by one) and ``score`` (of the automaton). A null text is empty
    and has its end token; a null ``held_out`` counts as false. Repeated rows
    are learnt and scored each, other columns aren't read, an empty table gives
    no rows.
    """
    blocks = materialise(counts.packed_blocks(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))), "text-blocks", **counts.FEW_ROWS)
    n_shards = counts.shards(blocks.agg(F.sum("size")).first()[0] or 0)

    def runs_of(k: int) -> DataFrame:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, packed in zip(batch["block"], batch["rows"]):
                    b = Block(packed, range(k, k + 1))
                    yield from counts.questions(block.as_py(), b.keys[k], b.weights[k], n_shards).to_batches()

        return counts.answer(blocks.mapInArrow(ask, counts.ASKED), mark=True).withColumn("asked", F.lit(k))

    # Each length is a job of its own, whose shuffled keys are gone before the next one starts.
    runs = functools.reduce(DataFrame.unionByName, [materialise(runs_of(k), "run-counts", free_shuffles=True) for k in range(1, order + 1)])

    def ask_arcs(block: pa.Table, answer: pa.Table) -> pa.Table:
        counted = Counted(block, answer, order)
        return counts.questions(block["block"][0].as_py(), counted.asked, counted.asked_counts(), n_shards)

    arcs = counts.answer(blocks.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(ask_arcs, counts.ASKED)).withColumn("asked", F.lit(0))
    answered = runs.unionByName(materialise(arcs, "arc-counts", free_shuffles=True))

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        counted = Counted(block, answer, order)
        b, totals = counted.block, counted.totals
        (total, words, *seldom), arcs = counted.arcs()
        seen = totals[1][b.runs[1]].astype(np.float64)
        root = (seen + 1) / (total + words + 1)
        steps = root.copy()
        for k in range(2, order + 1):
            once, twice = seldom[2 * k - 4 : 2 * k - 2]
            # One more run seen once and half a one seen twice keep the discount between 0 and 1.
            discount = (once + 1) / (once + 2 * twice + 2)
            visits = totals[k - 1][b.states[k]].astype(np.float64)
            # A state never visited in training doesn't exist: the shorter one reads the word.
            at = visits > 0
            ends, state = b.ends[k][at], b.states[k][at]
            steps[ends] = (np.maximum(totals[k][b.runs[k][at]] - discount, 0) + discount * arcs[k - 1][state] * steps[ends]) / visits[at]
        offsets = b.offsets - np.arange(len(b.offsets))
        add = lambda x: per_document(x[b.words], offsets)
        out = [np.diff(offsets), add(seen > 0), np.full(len(b.rows), int(total)), add(np.log10(root)), add(np.log10(steps))]
        return pa.table([b.rows["doc_id"], b.rows["held_out"], *map(pa.array, out)], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
