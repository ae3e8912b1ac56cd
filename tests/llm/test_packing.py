import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelens.llm.packing import WordTokens, fill_bins, pack_documents, tokenizer_file


def test_packs_every_token_once_and_gapless(frame):
    rng = random.Random(3)
    words = ["alpha", "Beta's", "gamma,", "délta", "42", "x", "don't", "ε ζ", "<|endoftext|>", "́e"]
    texts = [None, "", " \n", "one", "word " * 300] + [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(3, "one", None, None)]
    got = pack_documents(frame(rows, "doc_id long, text string, piece string, offset int"), tokenizer_file(), capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == r.piece * 64
        by_doc.setdefault(r.doc_id, []).append((r.start, ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i])
        if i == 3:
            pieces = pieces[:1]
        assert [x for _, ids in pieces for x in ids] == want
        assert len(pieces) == -(-len(want) // 64) and all(len(ids) == 64 for _, ids in pieces[:-1])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in got)
    assert len(by_sequence) <= 1.05 * total / 64 + 1


def test_empty_table(frame):
    assert pack_documents(frame([], "doc_id long, text string"), tokenizer_file()).count() == 0


@pytest.mark.parametrize("lengths, bins", [
    ([6, 5, 5, 4], 2), ([7, 6, 4, 3], 2), ([5, 4, 4, 3, 2, 2], 2), ([44, 24, 24, 22, 21, 17, 8, 8, 6, 6], None)])
def test_local_search_empties_bins(lengths, bins):
    capacity = 60 if max(lengths) > 20 else 10
    got = fill_bins(np.array(lengths), capacity)
    assert sorted(i for x in got for i in x) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in x) <= capacity for x in got)
    assert len(got) == (bins or -(-sum(lengths) // capacity))


def test_word_table_equals_the_tokenizer_on_whole_texts():
    rng = random.Random(5)
    chars = "aaabeIZz019 \n\t.,!?'-|<>éÉßñḈΣσİıŸ漢字😀½ªǅ  "
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["We'll SEE; it's <|endoftext|>ok!! (fine)...", "Straße ÉTÉ. Ça, là-bas?", "\x1c\x1d a\x85b"]
    tokens, tokenizer = WordTokens(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    ids, offsets = tokens.encode(pa.array(texts), 1)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1], repr(text)
