"""Chat records of several layouts; all records and turns here are made up for the tests."""

import json

import pytest

from tessera.llm import chat_format as c

ODD = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\| <| < | \\ é <"


def records(spark, rows):
    return spark.createDataFrame(
        [(conv, turn, None if r is None else r if isinstance(r, str) else json.dumps(r), "other") for conv, turn, r in rows],
        "conv_id long, turn long, record string, text string")


def test_layouts_give_the_same_turns(spark):
    said = [("user", "Why?"), ("assistant", "So.")]
    rows = [
        (1, 0, {"messages": [{"role": r, "content": t} for r, t in said]}),
        (2, 0, {"conversations": [{"value": t, "from": {"user": "human", "assistant": "gpt"}[r]} for r, t in said]}),
        (3, 0, {"prompt": "Why?", "completion": "So."}),
        (4, 0, {"output": "So.", "instruction": "Why?", "input": ""}),
        (5, 0, {"content": "Why?", "role": "user"}), (5, 1, {"completion": "So."}),
    ]
    found = c.canonical_turns(records(spark, rows)).orderBy("conv_id", "turn", "part").collect()
    for conv in range(1, 6):
        assert [(r.role, r.text) for r in found if r.conv_id == conv] == said
    longer = c.canonical_turns(records(spark, [(1, 0, {"instruction": "Add.", "input": "1 2"})])).collect()
    assert [(r.role, r.text) for r in longer] == [("user", "Add.\n\n1 2")]


def test_unknown_layouts_are_reported_and_give_no_turns(spark):
    rows = [(1, 0, {"ask": {"b": 1, "a": [2]}}), (1, 1, {"ask": {"a": [3, 4], "b": None}}), (2, 0, None), (3, 0, "{broken"),
            (4, 0, [1]), (5, 0, {"messages": []}), (6, 0, {})]
    assert c.canonical_turns(records(spark, rows)).count() == 0
    found = {(r.paths, r.n) for r in c.unknown_layouts(records(spark, rows)).collect()}
    assert found == {("ask.a[], ask.b", 2), (None, 3), ("", 1)}


def test_formatted_turns_are_read_back_exactly(spark):
    rows = [(role, text) for role in ("user", "assistant", None, "a\nb<|x", "") for text in (ODD, "", None, "\n", "x" * 9000)]
    turns = spark.createDataFrame([(0, k, 0, r, t) for k, (r, t) in enumerate(rows)],
                                  "conv_id long, turn long, part int, role string, text string")
    for row in c.format_turns(turns).collect():
        role, text = rows[row.turn]
        assert c.parse_turn(row.formatted) == (role or "", text or "")
        assert row.formatted.count(c.BEGIN) == row.formatted.count(c.END) == 1
        if role == "assistant":
            assert c.unescape(row.formatted[row.loss_start :][: row.loss_chars]) == (text or "")
        else:
            assert row.loss_start is None and row.loss_chars is None
    with pytest.raises(ValueError, match="not a formatted turn"):
        c.parse_turn("user: hello")


def test_digests_cover_whole_conversations_in_order(spark):
    import hashlib

    said = {k: [("assistant" if n % 2 else "user", f"{ODD} {k} {n}") for n in range(30)] for k in range(7)}
    rows = [(k, n, {"role": r, "content": t}) for k, turns in said.items() for n, (r, t) in enumerate(turns)]
    rows += [(0, 29, {"role": "assistant", "content": f"{ODD} 0 29"})]
    said[0] = [*said[0], said[0][-1]]
    found = c.conversation_digests(c.format_turns(c.canonical_turns(records(spark, rows[::-1])))).collect()
    assert len(found) == len(said)
    for row in found:
        turns = said[row.conv_id]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert c.conversation_digests(c.format_turns(c.canonical_turns(records(spark, [])))).count() == 0
