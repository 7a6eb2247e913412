from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermarts.llm import fingerprints as fp


def naive_ends(data):
    """The boundary rule byte by byte."""
    ends, at, h = [], 0, 0
    marks = []
    for i, byte in enumerate(data):
        h = ((h << 1) + int(fp._GEAR[byte])) % 2**32
        marks.append((h & int(fp._RARE) == 0, h & int(fp._FREQUENT) == 0))
    while at < len(data):
        end = at + 1
        while end < len(data):
            size = end - at
            rare, frequent = marks[end - 1]
            if size >= fp.LONGEST or (fp.SHORTEST <= size <= fp.USUAL and rare) or (size >= fp.USUAL and frequent):
                break
            end += 1
        ends.append(end)
        at = end
    return ends


@settings(max_examples=60, deadline=None)
@given(st.binary(max_size=3000))
def test_boundaries_follow_the_rule(data):
    assert fp.chunk_ends(data) == naive_ends(data)


def test_slices_do_not_change_boundaries(monkeypatch):
    data = random.Random(2).randbytes(20_000)
    whole = fp.chunk_ends(data)
    monkeypatch.setattr(fp, "_SLICE", 700)
    assert fp.chunk_ends(data) == whole and whole[-1] == len(data)
    assert 40 < len(data) / len(whole) < 110


def test_edits_and_shifts_keep_most_chunks(spark):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(900))
    other = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(900))
    rows = [(text, text), (text, "new start " + text), (text, text[: len(text) // 2]), (text, other), (None, ""), (None, text), (text, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(fp.containments(fp.fingerprints("a"), fp.fingerprints("b"))).collect()]
    assert got[0] == 1 and got[1] > 0.95 and 0.4 < got[2] < 0.55 and got[3] < 0.02 and got[4:] == [1, 0, 0]
    both = df.select(fp.compared_fingerprints("a", "b", "a").alias("f"), fp.fingerprints("a"), fp.fingerprints("b")).collect()
    assert [r.f.contained[0] for r in both] == got and all(r.f.contained[1] == 1 for r in both)
    assert all((r.f.fingerprint, r.f.others) == (r[1], [r[2], r[1]]) for r in both)


def test_an_empty_table_gives_no_fingerprints(spark):
    empty = spark.createDataFrame([], "text string, other string")
    assert empty.select(fp.fingerprints("text"), fp.containments("text", "other")).collect() == []
