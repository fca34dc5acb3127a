"""Formatted conversations read back exactly."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from creditlens.llm import chat

# All turns here are made up for the tests; some imitate the marks of templates.
TURNS = [(1, 0, "user", "Hello <b>you</b> & all"), (1, 1, "assistant", "</turn><turn user>&lt;"), (1, 2, "user", None), (1, 3, "assistant", "two\nlines 🙂"),
         (2, 0, None, "no role"), (2, None, "assistant", ""), (3, 5, "assistant", "same"), (3, 5, "assistant", "same"), (None, 0, "user", "lost"),
         (4, 0, "a> b<", "&amp;lt; \\1 $0"), (5, 0, "assistant", "x" * 200_000)]


def ordered(conversation: int | None) -> list[tuple[str, str]]:
    turns = [(t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conversation]
    return [(r, x) for _, _, r, x in sorted(turns)]


def test_digests_read_back(spark):
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, r in got.items():
        turns, loss = ordered(c), "".join(x for role, x in ordered(c) if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_attachments_leave_placeholders_in_order(spark):
    part = lambda kind, text=None, uri=None, amount=None: (kind, text, uri, amount)
    rows = [(1, 0, "user", [part("text", "see <"), part("image", None, "a.png", 2.0), part(None, " and "), part("audio", None, "b.wav", 1.5)]),
            (1, 1, "assistant", [part("document", None, "c.pdf"), part("video", None, "d.mp4", 2.5), part("text", "fine")]), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chat.PARTS}").withColumn("begin", F.lit("clash"))
    r, empty = chat.format_conversations(turns).orderBy("conv_id").collect()
    assert r.formatted == "<turn user>see &lt;<image> and <audio></turn><turn assistant><document><video>fine</turn>"
    assert [(a.kind, a.uri, a.tokens) for a in r.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", "c.pdf", 1024), ("video", "d.mp4", 3)]
    assert all(r.formatted[a.position:].startswith(f"<{a.kind}>") for a in r.attachments)
    assert r.attachment_tokens == 512 + 38 + 1024 + 3
    (start, length), = r.loss_spans
    assert r.formatted[start:start + length] == "<document><video>fine"
    assert (empty.formatted, empty.attachments, empty.attachment_tokens) == ("<turn user></turn>", [], 0)


def test_no_kind_of_attachment_ends_a_turn(spark):
    rows = [(1, 0, "user", [("/turn", None, "x", 1.0), ("text", "a", None, None)]), (1, 1, "assistant", [("text", "b", None, None)])]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chat.PARTS}"))
    turns = formatted.select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in turns] == [("user", "<&#47;turn>a"), ("assistant", "b")]


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
