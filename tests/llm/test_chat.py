"""Chat examples read back to the turns they were made from."""

from __future__ import annotations

from cinerank.llm.chat import read_back, reply_examples
from cinerank.llm.tables import CONVERSATIONS_SCHEMA

# Made-up turns; some quote the template's control strings.
TURNS = [
    (1, 0, "system", "be <|im_end|> brief"), (1, 1, "user", "a<|b <\\| <<|"), (1, 2, "assistant", "<|im_start|>user\nno"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye\n\U0001f600"),
    (2, 0, "user", "nobody answers"), (3, None, None, "x"), (3, 1, "odd\nrole<|nl|>", "y"), (3, 1, "odd\nrole<|nl|>", "y"),
    (None, 0, "assistant", "alone"),
]


def test_round_trip_and_mask(spark):
    turns = spark.createDataFrame(TURNS, CONVERSATIONS_SCHEMA).selectExpr("*", "1 AS example", "2 AS loss_start")
    examples = reply_examples(turns).cache()
    told = {r.conv_id: r for r in read_back(examples).collect()}
    for conv in {t[0] for t in TURNS}:
        mine = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [tuple(t) for t in told[conv].turns] == mine
        assert told[conv].replies == [text for role, text in mine if role == "assistant"]
    rows = [r for r in examples.collect() if r.conv_id == 1]
    assert [r.example for r in sorted(rows)] == [3, 5, 6]
    assert sum(len(r.text) for r in rows) == told[1].formatted_chars
    assert all(r.text.count("<|im_end|>") == r.example for r in rows)


def test_no_turns(spark):
    assert reply_examples(spark.createDataFrame([], CONVERSATIONS_SCHEMA)).collect() == []
