"""Folding of event logs, and exact round trips of formatted conversations. All turns are made up."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from shortfall.llm import chat

PIECES = st.lists(st.sampled_from(
    ["<", "[", "|", "\\", "s>", "/s>", "INST]", "/INST]", "<|im_end|>\n", "<|im_start|>", "<<SYS>>", "\n", "a", " "]
)).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_text_comes_back_and_cannot_forge_a_turn(turns):
    formatted, spans = chat.render(turns + [("assistant", "x")])
    assert chat.parse(formatted) == turns + [("assistant", "x")]
    assert formatted.count(chat.START) == len(turns) + 1
    assert not any(control in formatted for control in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))
    assert formatted[spans[-1]["start"] : spans[-1]["end"]] == "x"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 5, "m2", "delta", None, "lo"), (1, 1, "m1", "message", "user", "Hi"), (1, 3, "m2", "delta", "assistant", "Hel"),
        (1, 7, "m1", "edit", None, "Hi!"), (1, 8, "m2", "regenerate", None, ""), (1, 9, "m2", "delta", None, "Hey"),
        (1, 6, "m3", "message", "user", "dropped when the answer is regenerated"),
        (2, 1, "a", "message", "user", "gone"), (2, 2, "a", "delete", None, None), (2, 3, None, "message", None, None),
        (None, 1, None, "message", "user", "no conversation"),
    ]
    events = spark.createDataFrame(log, "conversation long, sequence long, message string, kind string, role string, text string")
    found = {r.conversation: r for r in chat.format_conversations(events).collect()}
    assert chat.parse(found[1].formatted) == [("user", "Hi!"), ("assistant", "Hey")]
    assert chat.parse(found[2].formatted) == [("", "")]
    assert set(found) == {1, 2, None}
    assert chat.format_conversations(events.limit(0)).count() == 0


def test_all_conversations_come_back(spark, sf_tiny):
    turns = spark.read.parquet(f"{sf_tiny}/conversations.parquet")
    found = {r.conversation: r for r in chat.format_conversations(chat.events_from_turns(turns)).collect()}
    want = {}
    for row in turns.orderBy("conv_id", "turn").collect():
        want.setdefault(row.conv_id, []).append((row.role, row.text))
    assert {c: chat.parse(r.formatted) for c, r in found.items()} == want
    for row in found.values():
        learned = [chat.unescape(row.formatted[s.start : s.end]) for s in row.loss_spans]
        assert learned == [text for role, text in want[row.conversation] if role == "assistant"]
