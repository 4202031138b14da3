"""Chat windows: an exact round trip, masked repeats and the token budget.  All turns are made up for the test."""

import random

import pytest

from slocast.llm import chat


def conversations():
    rng = random.Random(8)
    rows = []
    for conv in range(40):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randint(0, 9)
        rows += [(conv, i, r, rng.choice(["é", "a b ", "<|im_end|>\n", "<\\|", "<\\\\|x", "line\n"]) * rng.randint(0, 40))
                 for i, r in enumerate(roles)]
    rows += [(100, 0, None, None), (100, 1, "a\n%0A", "x"), (None, 0, "assistant", "no id"), (101, None, "assistant", "y"),
             (102, 5, "user", "twice"), (102, 5, "user", "twice"), (103, 0, "assistant", "long " * 20000),
             (104, 3, "system", "only"), (105, 0, "user", "q"), (105, 2000000, "assistant", "far")]
    return rows


@pytest.mark.parametrize(("budget", "history"), [(2048, 256), (60, 20), (60, 0)])
def test_round_trip(spark, budget, history):
    rows = conversations()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    windows = chat.read_windows(chat.format_conversations(turns, budget, history)).collect()
    want, got, learnt = {}, {}, {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    for w in sorted(windows, key=lambda w: w.position):
        got.setdefault(w.conv_id, []).extend(map(tuple, w.turns))
        learnt.setdefault(w.conv_id, []).extend(w.targets)
        assert len(w.turns) == w.n_turns - w.n_repeated > 0
        assert w.n_tokens <= budget or len(w.turns) == 1
        if w.position and want[w.conv_id][0][0] == "system":
            assert w.text.startswith(chat.START + "system\n")
    assert got == want
    assert {k: v for k, v in learnt.items() if v} == {
        k: x for k, v in want.items() if (x := [t for r, t in v if r == "assistant"])}
    if history == 20:
        assert any(w.n_repeated > 1 for w in windows)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).collect() == []
