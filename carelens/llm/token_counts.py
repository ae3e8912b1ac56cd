"""Token counts of whole texts, without moving any text or pre-token between tasks.

A byte-level tokenizer never joins characters across certain places, mostly the start of a word. Each text is
cut there, and its count is the sum over the pieces (pre-tokens). A first pass finds the pre-tokens that are
frequent in all texts; their lengths in tokens go to every task as one compact table. Pre-tokens that the table
lacks are encoded by the tokenizer, once for each worker process while its cache holds them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from carelens.llm.text import SPACE, in_blocks, utf8

#: Pre-tokens in the table that every task receives; each task proposes as many.
TABLE_SIZE = 20_000
#: Pre-tokens that a worker process remembers; beyond them it starts afresh.
CACHE_SIZE = 500_000
#: First bytes of characters that may be white space beyond ASCII, and control characters that some count as such.
DOUBTFUL = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3, 0x1C, 0x1D, 0x1E, 0x1F])
LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: How byte-level tokenizers write bytes: the printable ones of Latin-1 as themselves, the others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Token counts of single strings by a tokenizer file, remembered between tasks of a worker process."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        splits = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or splits.get("type") != "ByteLevel" or not splits["use_regex"] or splits["add_prefix_space"]:
            raise ValueError(f"{path}: not a byte-level tokenizer that splits texts by its own pattern")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t["content"] for t in parts["added_tokens"]]
        self.cache: dict[bytes, int] = {}

    @staticmethod
    def of(path: str) -> Encoder:
        """This process's encoder for a file."""
        if path not in _ENCODERS:
            _ENCODERS[path] = Encoder(path)
        return _ENCODERS[path]

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(self.tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]

    def cached(self, words: list[bytes]) -> list[int]:
        unknown = [w for w in words if w not in self.cache]
        if len(self.cache) + len(unknown) > CACHE_SIZE:
            self.cache, unknown = {}, words
        self.cache.update(zip(unknown, map(self.length, unknown)))
        return [self.cache[w] for w in words]

    def length(self, word: bytes) -> int:
        """Tokens of one piece. Plain words go straight to the merge rules, which is several times as fast."""
        text = word.decode()
        letters = text.removeprefix(" ")
        if letters.isalpha() and max(letters) < "\u0250":
            return len(self.tokenizer.model.tokenize(word.decode("latin-1").translate(BYTE_CHARS)))
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where no token can cross: all pieces end to end, and each text's first piece.

    A cut lies before white space that follows a word, before the last white space in front of a word, and
    behind it unless it is a blank, which belongs to the word. Another lies between a letter and a mark. Next to a character that may be white space
    beyond ASCII there is no cut.
    """
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(len(offsets), np.int64)
    space, doubtful = SPACE[data], DOUBTFUL[data]
    word_start = ~space & ~doubtful
    word_end = word_start.copy()
    word_end[1:] &= data[:-1] != 0xC2
    word_end[2:] &= ~(doubtful[:-2] & (data[:-2] > 0xC2))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = word_end[:-1] & space[1:] | space[:-1] & (data[:-1] != 0x20) & word_start[1:]
    letter = LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:-1] |= letter[:-1] & MARK[data[1:]]
    last = space[:-1] & word_start[1:]
    last[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    cut[:-2] |= last
    cut[offsets] = True
    places = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(places, offsets)


def _proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's most frequent pre-tokens with their counts."""
    total = None
    for batch in batches:
        for part in in_blocks(batch):
            found = pre_tokens(*utf8(part.column("text")))[0].value_counts()
            table = pa.table({"word": found.field("values"), "n": found.field("counts")})
            table = table.filter(pc.field("n") > 1)  # a pre-token found once in a block isn't frequent
            if total is not None:
                table = pa.concat_tables([total, table]).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
            # four times the size, so that words near the end of the list aren't lost between blocks
            total = table.sort_by([("n", "descending")]).slice(0, 4 * TABLE_SIZE)
    if total is not None:
        best = total.slice(0, TABLE_SIZE)
        yield from best.set_column(0, "word", best["word"].cast(pa.binary())).combine_chunks().to_batches()


def frequent_lengths(texts: DataFrame, tokenizer_path: str) -> tuple[pa.Array, np.ndarray]:
    """The most frequent pre-tokens of all texts, and how many tokens each has."""
    proposed = texts.select("text").mapInArrow(_proposed, "word binary, n long")
    best = proposed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(TABLE_SIZE)
    words = [bytes(r.word) for r in best.collect()]
    return pa.array(words, pa.large_binary()), np.array(Encoder.of(tokenizer_path).lengths([w.decode() for w in words]), np.int64)


def text_lengths(column: pa.Array, encoder: Encoder, frequent: pa.Array, frequent_tokens: np.ndarray) -> np.ndarray:
    """The number of tokens of each text."""
    pieces, first = pre_tokens(*utf8(column))
    encoded = pieces.dictionary_encode()
    known = np.asarray(pc.fill_null(pc.index_in(encoded.dictionary, frequent), -1), np.int64)
    tokens = np.append(frequent_tokens, 0)[known]
    missed = np.flatnonzero(known < 0)
    tokens[missed] = encoder.cached(encoded.dictionary.take(pa.array(missed)).to_pylist())
    out = np.diff(np.append(0, np.cumsum(tokens[np.asarray(encoded.indices)]))[first])
    for special in encoder.specials:  # they cut a text elsewhere, so such texts are encoded whole
        holding = np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring(column, special), False)))
        out[holding] = encoder.lengths(column.take(pa.array(holding)).to_pylist())
    return out


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes (of UTF-8) and n_tokens of every text in `docs` (doc_id, text; other columns are ignored).

    The tokenizer adds no special tokens but reads their strings inside texts as such. A null text is empty and
    has no tokens. Repeated rows are counted each for itself.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    table = texts.sparkSession.sparkContext.broadcast(frequent_lengths(texts, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_blocks(batch):
                text = part.column("text")
                size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
                tokens = text_lengths(text, Encoder.of(tokenizer_path), *table.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
