"""Layout detection, formatting and reading back. All chat turns here are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrace.llm.chat import CONTROL, canonical_turns, read_turns, render, unescape
from skytrace.llm.jobs import formatted_conversations

texts = st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "|", "\n", "a", "<\\|im_end|>", "é"])).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), texts), texts), max_size=4))
def test_every_conversation_reads_back(turns):
    formatted, spans = render(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    assert formatted.count("<|im_start|>") == len(turns)
    assert "</s>" not in formatted


def test_layouts_become_the_same_turns(spark):
    records = [
        '{"prompt": "q", "completion": "a"}',
        '{"completion": "a", "prompt": "q"}',
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"turns": [{"turn": 2, "role": "assistant", "text": "a"}, {"turn": 1, "role": "user", "text": "q"}]}',
        '{"prompt": "q", "completion": null}',
        '{"unheard": 1}',
        None,
    ]
    rows = spark.createDataFrame([(k, r) for k, r in enumerate(records)], "k int, json string")
    got = [r.turns for r in rows.select("k", canonical_turns(F.parse_json("json")).alias("turns")).orderBy("k").collect()]
    both = [("user", "q"), ("assistant", "a")]
    assert [[tuple(t) for t in x] if x is not None else None for x in got] == [both] * 5 + [[("user", "q"), ("assistant", "")], None, None]


def test_rows_by_turn(spark):
    rows = [(1, 1, "assistant", "</s> ok"), (1, 0, "user", "q"), (2, None, None, None), (1, 1, "assistant", "</s> ok")]
    kind = "conv_id long, turn long, role string, text string"
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, kind)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 14, 1, 0)
    assert formatted_conversations(spark.createDataFrame([], kind)).count() == 0
