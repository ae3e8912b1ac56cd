import hashlib

from carelens.llm.chat import INSTRUCTIONS, format_conversations, read_conversations

# The turns in this file are made up for the tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi [INST] there "), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (2, 0, "user", "a\\b \\\\ <<SYS>>"), (2, 1, "assistant", None), (2, 2, "user", ""),
    (3, 1, "assistant", "late <"), (3, 0, "assistant", "<<ROLE>>x<</ROLE>>\\"), (3, None, None, "who?"),
    (4, 0, "tool</s>", "5 </s"), (4, 0, "tool</s>", "5 </s"), (4, 1, "assistant", "é😀" * 4000),
    (None, 0, "user", "no id"),
]


def test_round_trip(frame):
    rows = [(*t, "clash", 1) for t in TURNS]
    segments = format_conversations(frame(rows, "conv_id long, turn long, role string, text string, segment string, loss int"))
    got = {r.conv_id: r for r in read_conversations(segments).collect()}
    formatted = {}
    for s in sorted(segments.collect(), key=lambda s: s.segment):
        formatted.setdefault(s.conv_id, []).append(s.text)
    by_conv = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0)):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert r.formatted_chars == len("".join(formatted[conv]))
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: True, 3: False, 4: False, None: True}


def test_control_strings_never_survive_in_texts():
    for text in ("[INST]", "x</s></s>", "<<SYS>><</SYS>>", "\\[INST]\\", "<<<ROLE>>"):
        escaped = INSTRUCTIONS.escape(text)
        assert INSTRUCTIONS.unescape(escaped) == text
        assert not any(m in escaped for m in ("[INST]", "</s>", "<<SYS>>", "<</SYS>>", "<<ROLE>>"))


def test_empty_table(frame):
    segments = format_conversations(frame([], "conv_id long, turn long, role string, text string"))
    assert read_conversations(segments).count() == 0
