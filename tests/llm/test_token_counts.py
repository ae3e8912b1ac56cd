import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelens.llm.token_counts import Encoder, count_tokens, text_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_encoding_whole_texts():
    rng = random.Random(12)
    chars = "aaabeIZz019 \n\t\r.,!?'-|<>éÉßΣİ漢字😀½  　\u0085\x1c\x1f«—…  "
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 40))) for _ in range(20_000)]
    texts += ["it's  we'll\n\n\nok \n x", "a  <|endoftext|>  b<|endoftext|>", " ", "  ", "\n\n", "", None, "word " * 5000]
    tokenizer = Tokenizer.from_file(PATH)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    frequent = pa.array([b" a", b"a", b"\n"], pa.large_binary())
    got = text_lengths(pa.array(texts), Encoder(PATH), frequent, np.array([1, 1, 1]))
    assert [(t, n, w) for t, n, w in zip(texts, got.tolist(), want) if n != w] == []


def test_counts_every_row(frame):
    texts = ["The cat sat.", "the Cat\nsat  on", None, "", "é" * 3, "The cat sat. " * 20_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, "x", None, None)]
    got = count_tokens(frame(rows, "doc_id long, text string, word string, n_tokens int"), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(frame([], "doc_id long, text string"), PATH).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
