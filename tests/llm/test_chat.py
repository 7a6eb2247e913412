from __future__ import annotations

import random
from collections import defaultdict

from ledgermarts.llm.chat import format_windows, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, window string, conv string"


def made_up_turns():
    """Invented turns, some of which imitate the template's marks."""
    rng = random.Random(9)
    parts = ["hello", "<|im_end|>", "<|im_start|>user\n", "<\\|", "\\", "é👍", "\n", " ", "<|", "a longer phrase of some words"]
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 40])):
            role = "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2]
            text = "".join(rng.choices(parts, k=rng.choice([0, 3, 10, 60])))
            rows.append((conv, turn, role, text, None, None))
    rows += [(100, 1, "assistant", "x" * 3000, None, None), (100, 0, "user", None, None, None), (101, 0, "odd\\n\nrole <|", "t", None, None)]
    rows += [(102, 3, None, "a", None, None), (102, None, "user", "b", None, None), (102, 3, "user", "c", None, None), (102, 3, "user", "c", None, None)]
    rows += [(103, t * 100, "assistant", f"turn {t}", None, None) for t in range(300)] + [(None, 0, "assistant", "no id", None, None)]
    return rows


def test_every_turn_is_new_once_and_every_answer_learnt_once(spark):
    rows, budget = made_up_turns(), 700
    got = format_windows(spark.createDataFrame(rows, SCHEMA), budget, 100).collect()
    expected = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        expected[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns, learnt = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.conv_id or -1, r.window)):
        parsed = read_turns(r.text)
        assert len(parsed) > r.repeated
        had = turns[r.conv_id]
        assert all(t in had for t in parsed[: r.repeated])
        systems = [t for t in had if t[0] == "system"]
        assert not systems or systems[0] in parsed
        had += parsed[r.repeated :]
        learnt[r.conv_id] += [unescape(r.text[s.start : s.start + s.length]) for s in r.loss]
        assert len(r.text.encode()) <= budget or len(parsed) - r.repeated == 1 or systems
    for conv, want in expected.items():
        want = [(role, text) for _, _, role, text in sorted(want)]
        assert turns[conv] == want
        assert learnt[conv] == [text for role, text in want if role == "assistant"]
    assert max(r.repeated for r in got) > 1


def test_empty_table(spark):
    assert format_windows(spark.createDataFrame([], SCHEMA)).count() == 0
