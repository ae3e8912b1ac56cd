"""A hidden Markov language model that scores texts.

Latent states emit symbols. Each frequent word is a symbol of its own; every other word shares the symbol
of its last two bytes, and its share of that symbol comes from its count in the whole corpus. Baum-Welch
counts are summed over all tasks; the scaled forward recursion gives each text's exact likelihood.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from carelens.llm.text import in_blocks, utf8, word_spans, written

#: What ends each text; no word holds it.
END = b"\n"
OWN_SYMBOLS, ENDINGS, KNOWN_WORDS = 16_384, 1_024, 131_072
SYMBOLS = OWN_SYMBOLS + ENDINGS
STATES = 8
#: Training cuts longer texts into runs of this many tokens; scoring doesn't.
TRAINING_RUN = 512


def _tokens(column: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """All tokens of a column end to end, A to Z lower-cased, and where each text's tokens begin."""
    data, offsets = utf8(column)
    first = word_spans(data, offsets)[2]
    words = b" ".join(data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])).lower().split()
    out: list[bytes] = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out += words[a:b]
        out.append(END)
    return out, first + np.arange(len(first))


def count_words(docs: DataFrame, held: int = 400_000) -> DataFrame:
    """How often each token occurs in all texts: word, n. Tasks add up what they read before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for part in (p for b in batches for p in in_blocks(b)):
            totals.update(_tokens(part.column("text"))[0])
            if len(totals) > held:
                yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.binary()), pa.array(list(totals.values()))], ["word", "n"])
                totals = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return OWN_SYMBOLS + crc32(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """The frequent words with their counts, and each symbol's tokens and distinct words; of bounded size."""
    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        frequent = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
        words, n = frequent["word"].to_pylist(), frequent["n"].to_numpy().astype(np.int64)
        ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int").alias("ending")
        by_ending = counts.groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        tokens, distinct = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
        for r in by_ending:
            tokens[OWN_SYMBOLS + r.ending], distinct[OWN_SYMBOLS + r.ending] = r.n, r.words
        for k, word in enumerate(words[:OWN_SYMBOLS]):
            tokens[_ending(word)] -= n[k]
            distinct[_ending(word)] -= 1
            tokens[k] = n[k]
        return cls(words, n, sum(r.n for r in by_ending), sum(r.words for r in by_ending), tokens, distinct)

    def shares(self) -> np.ndarray:
        """log10 of a count's unit share of each ending's tokens, with room for one unseen word."""
        return -np.log10(self.symbol_tokens + 0.5 * (self.symbol_words + 1))


ENCODED = "row long, doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long, base double, share double, rare array<binary>"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with the parts of its scores that frequent words decide and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        index = {w: k for k, w in enumerate(v.words)}
        symbol = np.array([k if k < OWN_SYMBOLS else _ending(w) for k, w in enumerate(v.words)] + [0], np.uint16)
        logs = np.append(np.log10(v.counts + 0.5), 0.0)
        share = np.where(symbol < OWN_SYMBOLS, 0.0, logs + v.shares()[symbol])
        row = TaskContext.get().partitionId() << 33
        for part in (p for b in batches for p in in_blocks(b)):
            tokens, first = _tokens(part.column("text"))
            codes = np.fromiter(map(index.get, tokens, repeat(-1)), np.int64, len(tokens))
            symbols = symbol[codes]
            others = np.flatnonzero(codes < 0)
            rare = [tokens[i] for i in others.tolist()]
            symbols[others] = np.fromiter(map(_ending, rare), np.uint16, len(rare))
            ends = pa.py_buffer((first * 2).astype(np.int32))
            n = np.diff(first)
            missing = np.searchsorted(others, first)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(n))), part.column("doc_id"), part.column("held_out"),
                pa.Array.from_buffers(pa.binary(), len(n), [None, ends, pa.py_buffer(symbols)]),
                pa.array(n), pa.array(n - np.diff(missing)),
                pa.array(np.add.reduceat(logs[codes], first[:-1])), pa.array(np.add.reduceat(share[codes], first[:-1])),
                pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(rare, pa.binary())),
            ], [x.split()[0] for x in ENCODED.split(", ")])
            row += len(n)

    return docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string")).mapInArrow(run, ENCODED)


@dataclass
class Model:
    """start: states. moves: states x states. emits: symbols x states."""
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, unigram: np.ndarray, prior: float = 50.0) -> Model:
        """Most likely probabilities for the counts, drawn a little towards the symbols' overall shares."""
        emits = emits + prior * unigram[:, None]
        return cls((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), emits / emits.sum(0))

    def counts(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of starts, moves and emissions for many sequences at once (forward-backward)."""
        order = Steps(first)
        at, forward, scale = order.tokens(), [], []
        seen = symbols[at]
        emitted = self.emits[seen]
        state = None
        for a, b in order.spans:
            state = emitted[a:b] * (self.start if state is None else state[:b - a] @ self.moves)
            total = state.sum(1, keepdims=True)
            state = state / total
            forward.append(state)
            scale.append(total)
        moves = np.zeros_like(self.moves)
        posterior = np.empty_like(emitted)
        back = np.zeros((0, len(self.start)))
        for t in range(len(order.spans) - 1, -1, -1):
            a, b = order.spans[t]
            ahead = np.ones((b - a, len(self.start)))
            if len(back):
                moves += forward[t][:len(back)].T @ back
                ahead[:len(back)] = back @ self.moves.T
            posterior[a:b] = forward[t] * ahead
            back = emitted[a:b] * ahead / scale[t]
        emits = np.stack([np.bincount(seen, posterior[:, k], SYMBOLS) for k in range(len(self.start))], 1)
        a, b = order.spans[0]
        return posterior[a:b].sum(0), moves * self.moves, emits

    def log10_likelihood(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence of symbols, by the scaled forward recursion over all of it."""
        order = Steps(first)
        out = np.zeros(len(first) - 1)
        state = None
        for t, (a, b) in enumerate(order.spans):
            state = self.emits[symbols[order.starts[:b - a] + t]] * (self.start if state is None else state[:b - a] @ self.moves)
            total = state.sum(1)
            out[order.rank[:b - a]] += np.log10(total)
            state = state / total[:, None]
        return out


class Steps:
    """Walk sequences side by side, longest first, so that each step is one array operation."""

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        self.rank = np.argsort(-lengths, kind="stable")
        self.starts = first[:-1][self.rank]
        active = np.searchsorted(-lengths[self.rank], -np.arange(lengths.max(initial=0)), "left")
        ends = np.cumsum(active)
        self.spans = list(zip((ends - active).tolist(), ends.tolist()))

    def tokens(self) -> np.ndarray:
        """Position of every token, step by step."""
        return np.concatenate([self.starts[:b - a] + t for t, (a, b) in enumerate(self.spans)]) if self.spans else np.zeros(0, int)


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    return data.view(np.uint16), offsets // 2


def _runs(first: np.ndarray) -> np.ndarray:
    """Cut sequences into runs of at most TRAINING_RUN tokens."""
    return np.unique(np.concatenate([first, *(np.arange(a, b, TRAINING_RUN) for a, b in zip(first[:-1], first[1:]) if b - a > TRAINING_RUN)]))


def train(encoded: DataFrame, vocabulary: Vocabulary, passes: int = 4, sample: int = 1500, seed: int = 7) -> Model:
    """Baum-Welch: a start from `sample` texts on the driver, then `passes` over every training text.

    The sample only breaks the symmetry between states. All counts that the model keeps are sums over the
    whole corpus.
    """
    unigram = vocabulary.symbol_tokens + 0.5
    unigram = unigram / unigram.sum()
    texts = encoded.filter("not held_out").select("row", "symbols")
    rng = np.random.default_rng(seed)
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1)),
                  unigram[:, None] * rng.gamma(2.0, 0.5, (SYMBOLS, STATES)))
    model.emits /= model.emits.sum(0)
    few = texts.orderBy(F.xxhash64("row")).limit(sample).select("symbols").toArrow()["symbols"]
    symbols, first = _symbols(few)
    if not len(symbols):
        return Model.from_counts(model.start, model.moves, np.zeros((SYMBOLS, STATES)), unigram)
    for _ in range(25):
        model = Model.from_counts(*model.counts(symbols, _runs(first)), unigram)
    for _ in range(passes):
        model = Model.from_counts(*_corpus_counts(texts, model), unigram)
    return model


def _corpus_counts(texts: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shared = texts.sparkSession.sparkContext.broadcast(model)
    columns = [f"s{k}" for k in range(STATES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        for part in (p for b in batches for p in in_blocks(b, "symbols", 1 << 20)):
            symbols, first = _symbols(part.column("symbols"))
            start, moves, emits = shared.value.counts(symbols, _runs(first))
            total += np.vstack([emits, moves, start])
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(STATES))], ["item", *columns])

    parts = texts.select("symbols").mapInArrow(run, "item long, " + ", ".join(f"{c} double" for c in columns))
    sums = parts.groupBy("item").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    shared.destroy()
    total = np.zeros((SYMBOLS + STATES + 1, STATES))
    total[sums["item"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], 1)
    return total[-1], total[SYMBOLS:-1], total[:SYMBOLS]


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows whose held_out is false and score all rows.

    docs needs doc_id, text and held_out; other columns are ignored. A null text is empty: it has its end
    token alone. Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words drawn one by
    one) and score (this model), both log10 probabilities. With nothing to train on, all words are unseen.
    """
    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    counts = written(count_words(docs.filter("not held_out")), "word-counts")
    vocabulary = Vocabulary.of(counts)
    encoded = written(encode(docs, vocabulary), "encoded-texts")
    model = docs.sparkSession.sparkContext.broadcast(train(encoded, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_blocks(b, "symbols", 1 << 21)):
            likelihood = pa.array(model.value.log10_likelihood(*_symbols(part.column("symbols"))))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], likelihood], [*part.schema.names[:-1], "likelihood"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "share"]
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, share double, likelihood double"
    scored = encoded.select(*kept, "symbols").mapInArrow(score, schema)

    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int")
    room = F.element_at(F.array(*(F.lit(float(x)) for x in vocabulary.shares()[OWN_SYMBOLS:])), ending + 1)
    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    others = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * log_count).alias("more_base"), F.sum(F.col("times") * (log_count + room)).alias("more_share"))

    def both(a: str, b: str) -> F.Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    norm = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("n_known", "more_known").alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (both("base", "more_base") - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("likelihood") + both("share", "more_share")).alias("score"))
