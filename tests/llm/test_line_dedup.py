from __future__ import annotations

import random

from ledgermarts.llm import line_dedup

SCHEMA = "doc_id long, text string, line string, doc string, n_chars long"


def made_up_line(rng, words):
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(words))


def test_one_occurrence_of_similar_lines_stays(spark):
    rng = random.Random(6)
    own = [made_up_line(rng, rng.randint(5, 60)) for _ in range(120)]
    notice, long_notice = "All rights reserved, printed in 1999 (c).", made_up_line(rng, 250)
    edited = long_notice.replace(" ", "  ", 3)[:-3] + "xyz"
    docs = {i: [own[3 * i], "Short one", own[3 * i + 1], own[3 * i + 2]] for i in range(40)}
    docs[5].insert(1, notice)
    docs[9].insert(0, "ALL rights reserved - printed in 2024 (c)")
    docs[9].append(notice)
    docs[7].append(long_notice)
    docs[30].insert(2, edited)
    docs[50] = [notice]
    rows = [(i, "\n".join(lines), None, "x", 1) for i, lines in docs.items()]
    odd = [(60, None, None, None, None), (61, "", None, None, None), (None, own[0], None, None, None), (62, "\n\n", None, None, None)]
    repeated = (70, made_up_line(rng, 9) + "\n" + notice, None, None, None)
    table = spark.createDataFrame(rows + odd + [repeated, repeated], SCHEMA)
    result = line_dedup.dedup_lines(table)
    assert result.columns == table.columns
    got = sorted(((r.doc_id, r.text) for r in result.collect()), key=str)
    for i in (9, 30, 50):
        docs[i] = [own[3 * i], "Short one", own[3 * i + 1], own[3 * i + 2]] if i < 50 else None
    want = [(i, "\n".join(lines)) for i, lines in docs.items() if lines]
    want += [(60, None), (61, ""), (62, "\n\n")] + [(70, repeated[1].split("\n")[0])] * 2
    assert got == sorted(want, key=str)
    assert line_dedup.dedup_lines(table.limit(0)).count() == 0


def test_lines_with_one_or_two_changed_words_meet(spark):
    rng = random.Random(9)
    texts, changed = [], []
    for n, changes in [(10, 1), (10, 2), (30, 2), (30, 5)] * 60:
        words = made_up_line(rng, n).split()
        texts.append(" ".join(words))
        for i in rng.sample(range(n), changes):
            words[i] = "".join(rng.choices("vwxyz", k=len(words[i])))
        changed.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(changed)]
    near = spark.createDataFrame(list(zip(range(240), texts, changed)), "i long, a string, b string")
    similar = {r.i for r in near.filter(line_dedup._edit_similar("a", "b", 80)).collect()}
    left = {r.doc_id for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(similar) > 150 and set(range(240)) <= left
    assert len([i for i in similar if 1000 + i not in left]) >= 0.97 * len(similar)
    assert all(1000 + i in left for i in range(240) if i not in similar)


def test_edit_similarity(spark):
    pairs = [("a" * 50, "a" * 41), ("a" * 50, "a" * 39), ("b" * 9000, "b" * 8990 + "c" * 10), ("b" * 9000, "c" * 9000)]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert [r[0] for r in df.select(line_dedup._edit_similar("a", "b", 80)).collect()] == [True, False, True, False]


def test_inserted_text_does_not_hide_similarity(spark):
    rng = random.Random(4)
    lines = [made_up_line(rng, n) for n in (380, 380, 3000, 3000, 3000)]
    extra = made_up_line(rng, 10) + " "
    middle = lines[3][:5000] + extra * 20 + lines[3][5000:9000] + lines[3][9300:]
    pairs = [(lines[0], extra + lines[0]), (lines[1][60:], lines[1]), (lines[2], extra + lines[2]), (lines[3], middle), (lines[2], lines[4])]
    pairs += [(b, a) for a, b in pairs]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    got = {r.i: r.near for r in df.select("i", line_dedup._edit_similar("a", "b", 80).alias("near")).collect()}
    assert [got[i] for i in range(10)] == [True, True, True, True, False] * 2


def test_short_lines_and_scripts_without_blanks(spark):
    rights, dense = "All rights reserved.", "今天天气很好我们一起去河边散步然后回家吃晚饭"
    texts = [f"{rights}\nMore\n{dense}", f"all rights reserved\nMore\n{dense.replace('河', '湖')}", f"No rights reserved\n{dense[::-1]}", f"{dense[:12]}\nMore", dense[:12]]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: texts[0], 1: "More", 2: texts[2], 3: texts[3]}


def test_very_long_equal_lines_keep_one_occurrence(spark):
    long_line = "alpha beta gamma " * 25_000
    longest = "delta epsilon " * 600_000  # more word pairs than a counter holds
    docs = spark.createDataFrame([(1, long_line), (2, "own words stand here too\n" + long_line), (3, longest), (4, longest)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {1: long_line, 2: "own words stand here too", 3: longest}
