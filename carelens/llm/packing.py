"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only documents longer than a sequence are cut. Pieces are placed best-fit first, then a local search
moves, exchanges one for one, and exchanges two for one between underfull bins. Each step raises the
sum of squared fills, so bins drift to full or empty.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from carelens.llm.text import in_blocks, ranges, utf8, word_spans, written

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
#: A sequence with at most this many free tokens is closed; others are packed again with later pieces.
SLACK = 4
#: Pieces are packed in lots of this many sequences' worth of tokens; what stays open goes to the next lot.
LOT_SEQUENCES = 1000
_CACHE: dict[str, WordTokens] = {}
#: Characters that a tokenizer groups into a piece of its own behind a word.
PUNCTUATION = "!#$%&()*+,-./:;=?@"


class WordTokens:
    """Token ids of texts by a lower-casing tokenizer that never joins characters across white space.

    Each distinct word is tokenised once, until the table of words is full; later words are then forgotten
    after the texts that held them. Words of letters with at most punctuation behind them go straight to the tokenizer's merge model, which is
    several times as fast; all others take the tokenizer's whole way.
    """

    def __init__(self, path: str, most_words: int = 250_000):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        to_chars = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_chars = {ord(c): to_chars.pre_tokenize_str(c)[0][0] for c in map(chr, range(128))}
        for b in range(128, 256):  # both bytes of a two-byte character name themselves
            if b < 192:
                self.byte_chars[b] = to_chars.pre_tokenize_str(bytes([0xC3, b]).decode())[0][0][1]
            elif 194 <= b < 224:
                self.byte_chars[b] = to_chars.pre_tokenize_str(bytes([b, 0x80]).decode())[0][0][0]
        self.index: dict[bytes, int] = {}
        self.pieces: dict[str, list[int]] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def word(self, word: bytes) -> list[int]:
        text = word.decode()
        stem = text.rstrip(PUNCTUATION)
        if stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem:
            return self.piece(stem.lower()) + (self.piece(text[len(stem):]) if len(stem) < len(text) else [])
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def piece(self, text: str) -> list[int]:
        data = text.encode()
        if (known := self.index.get(data)) is not None:
            return self.ids[self.starts[known]:self.starts[known] + self.lengths[known]].tolist()
        if (ids := self.pieces.get(text)) is None:
            ids = self.pieces[text] = [t.id for t in self.tokenizer.model.tokenize(data.decode("latin-1").translate(self.byte_chars))]
        return ids

    def learn(self, words: list[bytes]) -> None:
        encoded = list(map(self.word, words))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())))
        self.pieces.clear()

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids end to end, each text followed by end_id, and each text's offset among them."""
        data, offsets = utf8(column)
        first = word_spans(data, offsets)[2]
        words = b" ".join(data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])).lower().split()
        known = len(self.index), len(self.ids)
        if unknown := list(set(words).difference(self.index)):
            self.learn(unknown)
        codes = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[codes]
        before = np.append(0, np.cumsum(lengths))[first] + np.arange(len(first))
        out = np.full(before[-1], end_id, np.uint32)
        place = np.ones(before[-1], bool)
        place[before[1:] - 1] = False
        out[place] = self.ids[ranges(self.starts[codes], lengths)]
        if len(self.index) > self.most_words:
            for word in unknown:
                del self.index[word]
            self.starts, self.lengths, self.ids = self.starts[:known[0]], self.lengths[:known[0]], self.ids[:known[1]]
        return out, before


def fill_bins(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items per bin: best fit on falling lengths, then a local search between the underfull bins."""
    bins: list[list[int]] = []
    spaces: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect.bisect_left(spaces, (n, -1))
        if at < len(spaces):
            space, b = spaces.pop(at)
            bins[b].append(i)
        else:
            space, b = capacity, len(bins)
            bins.append([i])
        if space > n:
            bisect.insort(spaces, (space - n, b))
    return improved(bins, lengths, capacity)


def improved(bins: list[list[int]], lengths: np.ndarray, capacity: int, effort: int = 40) -> list[list[int]]:
    """Empty bins by moves and exchanges that raise the squared fill.

    The emptiest bins give and the fullest others that still have space take, until no bin changes or no
    smaller number of bins could hold the items. `effort` bounds how many bins are tried in a round, and
    the rounds, not what is packed.
    """
    least = -(-int(lengths.sum()) // capacity)
    fill = [int(lengths[x].sum()) for x in bins]
    changed = True
    while changed and effort and sum(map(bool, bins)) > least:
        changed, effort = False, effort - 1
        for donor in sorted((b for b in range(len(bins)) if bins[b]), key=fill.__getitem__)[:effort]:
            takers = [b for b in range(len(bins)) if max(1, fill[donor]) <= fill[b] < capacity and b != donor]
            for taker in sorted(takers, key=fill.__getitem__, reverse=True)[:effort]:
                if bins[donor] and (step := best_step(bins[donor], bins[taker], lengths, capacity - fill[taker])):
                    gives, returns = step
                    bins[donor] = [i for i in bins[donor] if i not in gives] + list(returns)
                    bins[taker] = [i for i in bins[taker] if i not in returns] + list(gives)
                    gain = int(sum(lengths[i] for i in gives) - sum(lengths[i] for i in returns))
                    fill[donor], fill[taker], changed = fill[donor] - gain, fill[taker] + gain, True
    return [x for x in bins if x]


def best_step(donor: list[int], taker: list[int], lengths: np.ndarray, space: int) -> tuple[tuple, tuple] | None:
    """The move (one for none) or exchange (one for one, two for one) that fills the taker most, if any does."""
    best, found = 0, None
    singles = sorted((int(lengths[i]), (i,)) for i in donor)[:64]
    pairs = [(a + b, x + y) for k, (a, x) in enumerate(singles[:12]) for b, y in singles[k + 1:12]]
    back = [(0, ())] + [(int(lengths[i]), (i,)) for i in taker[:64]]
    for n, gives in singles + pairs:
        for m, returns in back:
            if best < n - m <= space and (len(gives) == 1 or returns):
                best, found = n - m, (gives, returns)
    return found


def _pieces(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int) -> pa.Table:
    lengths = np.diff(offsets)
    counts = -(-lengths // capacity)
    number = ranges(np.zeros(len(counts), np.int64), counts)
    start = number * capacity
    doc = np.repeat(np.arange(len(counts)), counts)
    size = np.minimum(capacity, lengths[doc] - start)
    ends = np.append(0, np.cumsum(size)) * 4
    payload = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
    return pa.table({"doc_id": doc_ids.take(pa.array(doc)), "piece": pa.array(number, pa.int32()), "start": start,
                     "length": size, "ids": payload.cast(pa.binary())})


def _placed(pieces: pa.Table, capacity: int, first_bin: int) -> tuple[pa.Table, np.ndarray, int]:
    """Pieces with their sequence and offset, and which of them lie in sequences that are not full."""
    lengths = pieces["length"].to_numpy()
    bins = fill_bins(lengths, capacity)
    order = np.fromiter((i for x in bins for i in x), np.int64, len(lengths))
    sizes = np.fromiter(map(len, bins), np.int64, len(bins))
    number = np.repeat(np.arange(len(bins)), sizes)
    ends = np.cumsum(lengths[order])
    offset = ends - lengths[order]
    offset -= offset[np.cumsum(sizes) - sizes][number] if len(bins) else 0
    fill = np.bincount(number, lengths[order], len(bins))
    out = pieces.take(pa.array(order)).append_column("sequence_id", pa.array(first_bin + number))
    return out.append_column("offset", pa.array(offset)), fill[number] < capacity - SLACK, first_bin + len(bins)


def _pack_tokens(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    if path not in _CACHE:
        _CACHE[path] = WordTokens(path)
    tokens = (_pieces(part.column("doc_id"), *_CACHE[path].encode(part.column("text"), end_id), capacity)
              for batch in batches for part in in_blocks(batch))
    yield from _pack_stream(tokens, capacity)


def _pack_stream(tables: Iterator[pa.Table], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack lot by lot; underfull sequences are taken apart and join the next lot."""
    number, held, tokens = TaskContext.get().partitionId() << 33, [], 0
    for table in tables:
        held.append(table)
        tokens += int(table["length"].to_numpy().sum())
        if tokens >= LOT_SEQUENCES * capacity:
            placed, is_open, number = _placed(pa.concat_tables(held), capacity, number)
            yield from _rows(placed.filter(pa.array(~is_open)), False)
            held = [placed.filter(pa.array(is_open)).drop_columns(["sequence_id", "offset"])]
            tokens = int(held[0]["length"].to_numpy().sum())
    if held:
        placed, is_open, _ = _placed(pa.concat_tables(held), capacity, number)
        yield from _rows(placed.filter(pa.array(~is_open)), False)
        yield from _rows(placed.filter(pa.array(is_open)), True)


def _rows(table: pa.Table, is_open: bool) -> list[pa.RecordBatch]:
    marked = table.append_column("is_open", pa.array(np.full(len(table), is_open)))
    return marked.combine_chunks().to_batches(max_chunksize=1000)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and pack them into as few sequences of at most `capacity` tokens as found.

    docs needs doc_id and text; other columns are ignored. A null text is empty and still gives its end
    token. Repeated rows are packed each for itself; an empty table gives no rows. Returns one row per
    piece: doc_id, piece, start, length, ids (little-endian unsigned 32-bit), sequence_id, offset.

    Each task packs what it reads. The sequences that it leaves underfull are then dealt to a few tasks
    and packed again.
    """
    schema = PIECES + ", is_open boolean"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = written(texts.mapInArrow(lambda batches: _pack_tokens(batches, tokenizer_path, capacity, end_id), schema), "packed")
    is_open = packed.filter("is_open")
    tokens = is_open.select(F.sum("length")).first()[0] or 0
    tasks = max(1, int(tokens) // (LOT_SEQUENCES * capacity))
    pieces = is_open.drop("sequence_id", "offset", "is_open").repartition(tasks)
    again = pieces.mapInArrow(lambda batches: _pack_stream((pa.Table.from_batches([b]) for b in batches), capacity), schema)
    again = again.withColumn("sequence_id", -1 - F.col("sequence_id"))
    return packed.filter("not is_open").unionByName(again).drop("is_open")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
