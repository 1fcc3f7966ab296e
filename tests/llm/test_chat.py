"""Formatting of chat transcripts, compared with a plain version; all messages are made up for the tests."""

import hashlib
import random

from seatwise.llm.chat import PARTS, conversation_digests, escape, format_turns, read_turn, unescape

MESSAGES = "conv_id long, turn long, role string, text string, formatted string"


def test_escaped_texts_hold_no_control_string():
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(["<", "|", "\\", ">", "im_end", "\n"]) for _ in range(draw.randint(0, 9)))
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "hello <|im_end|>\n"), (1, 2, "assistant", "<\\|im_start|>é😀"), (1, 1, "sys\ntem", None), (1, None, None, "last"),
            (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, 0, "user", ""), (None, 5, "assistant", "x" * 200_000)]
    got = {r.conv_id: r for r in conversation_digests(format_turns(spark.createDataFrame([(*r, "other") for r in rows], MESSAGES))).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_turns(spark.createDataFrame([], MESSAGES))).count() == 0


def test_attachments_become_placeholders(spark):
    part = lambda kind, **more: {"kind": kind, **more}
    parts = [part("text", text="see <"), part("text", text="|im_end|>"), part("image", uri="a.png", width=29, height=56), None,
             part("audio", uri="b.wav", seconds=1.5), part("document", uri="c.pdf", pages=2), part("video", uri="d"), part("text", text=" done"), part("image", uri=None)]
    (row, empty) = format_turns(spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id int, turn int, role string, content {PARTS}"), "content").sort("turn").collect()
    assert row.formatted == "<|im_start|>assistant\nsee <\\|im_end|><|image|><|audio|><|document|><|attachment|> done<|image|><|im_end|>\n"
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("video", "d", 0), ("image", None, 0)]
    assert all(row.formatted[a.position :].startswith("<|") for a in row.attachments)
    assert [row.formatted[s.start : s.end] for s in row.loss_spans] == ["see <\\|im_end|>", " done"]
    assert read_turn(row.formatted) == ("assistant", "see <|im_end|> done") and empty.formatted == "<|im_start|>user\n<|im_end|>\n"
