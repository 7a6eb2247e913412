"""Masks match like a plain LIKE join, few or many, with or without fixed text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgermarts.functions.patterns import INLINE_MASKS, spark_like_pattern
from ledgermarts.operators import masks as mask_ops
from ledgermarts.operators.mask_index import like_pattern, matching_masks

ODD_MASKS = ["%tail%end%", "exact", "a_c%", "%\\%off%", "%я%", "_", "__", "%\\ы%", "tr\\", "%x\\\\y%", "%\n%", "%😀b%", "%ab%", "%ab%", "\\_%"]


def made_up_comments():
    rng = random.Random(1)
    words = ["tail", "end", "exact", "abc", "10%off", "я", "ы", "tr\\", "x\\y", "_", "\n", "😀b", "w7x", "", " "]
    drawn = ["".join(rng.choice(words) for _ in range(rng.randint(1, 5))) for _ in range(300)]
    return [*words, *drawn, "long " * 3000 + "tail end", None, None]


def tables(spark, masks):
    postings = spark.createDataFrame(list(enumerate(made_up_comments())), "n int, Comment string")
    rows = [(i % 2 + 1, i, m, i) for i, m in enumerate(masks)]
    return postings, spark.createDataFrame(rows, "list_num int, position int, mask_string string, id long")


def like_join(spark, postings, masks):
    """Pairs of posting and mask by a plain LIKE of each with each."""
    patterns = spark.createDataFrame([(r.id, r.list_num, spark_like_pattern(r.mask_string)) for r in masks.collect()], "id long, list_num int, mask string")
    return {(r.n, r.id, r.list_num) for r in postings.join(patterns, F.expr("Comment LIKE mask")).select("n", "id", "list_num").collect()}


@pytest.mark.parametrize("length", [0, INLINE_MASKS, 3000])
def test_flags_and_joins_equal_a_like_join(spark, length):
    postings, masks = tables(spark, (ODD_MASKS + [f"%w{i}x%" for i in range(length)])[: max(length, len(ODD_MASKS))])
    want = like_join(spark, postings, masks)
    everything = {r.n for r in postings.collect()}
    for list_num in (1, 2):
        matched = {n for n, _, number in want if number == list_num}
        assert {r.n for r in mask_ops.mask_semi_join(postings, masks, list_num).collect()} == matched
        assert {r.n for r in mask_ops.mask_anti_join(postings, masks, list_num).collect()} == everything - matched
    hits = {r.position: r.postings for r in mask_ops.mask_hit_counts(postings, masks).collect()}
    assert hits == {r.id: sum(i == r.id for _, i, _ in want) for r in masks.collect()}


@pytest.mark.parametrize("extra", [[], ["%"], ["%%", "___%"]])
def test_index_finds_every_mask(spark, extra):
    postings, masks = tables(spark, ODD_MASKS + extra)
    got = matching_masks(postings.dropDuplicates(["Comment"]).filter("Comment IS NOT NULL"), masks)
    want = like_join(spark, postings.dropDuplicates(["Comment"]), masks)
    rows = [(r.Comment, r.id) for r in got.collect()]
    assert len(rows) == len(set(rows)) == len(want)


def test_a_hundred_thousand_masks_stay_a_table(spark):
    numbers = spark.range(100_000).select(
        F.lit(1).alias("list_num"), F.col("id").cast("int").alias("position"), F.concat(F.lit("%order "), F.hex(F.xxhash64("id")), F.lit("%")).alias("mask_string"), "id"
    )
    some = [r.mask_string.strip("%") for r in numbers.filter("id % 9999 = 0").collect()]
    postings = spark.createDataFrame([(i, f"for {text}, thanks") for i, text in enumerate(some)] + [(-1, "order"), (-2, None)], "n int, Comment string")
    assert mask_ops.few_masks(numbers) is None
    assert {r.n for r in mask_ops.mask_semi_join(postings, numbers, 1).collect()} == set(range(len(some)))


def test_patterns_in_columns_equal_patterns_in_python(spark):
    masks = [*ODD_MASKS, "\\", "\\\\", "\\\\\\", "a\\b\\%", "%\\", ""]
    rows = spark.createDataFrame([(m,) for m in masks], "mask string").select("mask", like_pattern(F.col("mask")).alias("pattern")).collect()
    assert {r.mask: r.pattern for r in rows} == {m: spark_like_pattern(m) for m in masks}
