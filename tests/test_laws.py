"""Laws that relate queries to each other over the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgermarts import jobs
from ledgermarts.functions.patterns import spark_like_pattern
from tests import compare


def test_asof_join_never_adds_rows_and_quarantine_completes_it(spark, odd_dir):
    ops = jobs.T.operations(spark, odd_dir).count()
    joined = jobs.asof_rate_join(spark, odd_dir).count()
    dropped = jobs.unconverted_operations(spark, odd_dir).count()
    assert joined <= ops
    assert joined + dropped == ops


def test_semi_and_anti_join_split_postings(spark, odd_dir):
    ops = jobs.T.operations(spark, odd_dir)
    for list_num in (1, 2):
        semi = jobs.mask_semi_join(spark, odd_dir, list_num)
        anti = jobs.mask_anti_join(spark, odd_dir, list_num)
        assert semi.count() + anti.count() == ops.count()
        assert compare.spark_rows(semi.unionAll(anti)) == compare.spark_rows(ops)


def test_vehicle_and_cars_add_up_to_payments(spark, odd_dir):
    pay = jobs.payment_amt(spark, odd_dir)
    veh = jobs.vehicle_payments_amt(spark, odd_dir)
    cars = jobs.cars_amt(spark, odd_dir)
    joined = pay.join(veh, ["AccountID", "DateOp"]).join(cars, ["AccountID", "DateOp"])
    off = joined.filter(
        F.col("PmtAmt").isNotNull()
        & F.col("VehicleAmt").isNotNull()
        & F.col("CarsAmt").isNotNull()
        & (F.abs(F.col("VehicleAmt") + F.col("CarsAmt") - F.col("PmtAmt")) > F.lit(0.011))
    )
    assert off.count() == 0


def test_payments_mart_is_unique_per_account_and_day(spark, odd_dir):
    mart = jobs.corporate_payments(spark, odd_dir)
    assert mart.count() == mart.select("AccountID", "CutoffDate").distinct().count()


def test_validity_periods_contain_the_asof_rate(spark, odd_dir):
    periods = jobs.rate_validity_periods(spark, odd_dir)
    joined = jobs.asof_rate_join(spark, odd_dir).alias("a").join(
        periods.alias("p"),
        (F.col("a.Currency") == F.col("p.Currency"))
        & (F.col("a.DateOp") >= F.col("p.valid_from"))
        & (F.col("p.valid_to").isNull() | (F.col("a.DateOp") <= F.col("p.valid_to"))),
    )
    assert joined.filter(~F.col("a.Rate").eqNullSafe(F.col("p.Rate"))).count() == 0
    assert joined.count() == jobs.asof_rate_join(spark, odd_dir).count()


def test_like_pattern_rewrite_keeps_meaning():
    assert spark_like_pattern("%a\\\\b%") == "%a\\\\b%"
    assert spark_like_pattern("%\\%%") == "%\\%%"
    assert spark_like_pattern("%\\q%") == "%q%"
    assert spark_like_pattern("%x\\") == "%x\\\\"


def test_like_matching_edges(spark):
    from ledgermarts.functions.patterns import matches_any

    # Made-up comments for the test: newline, backslash, decomposed letter, NULL.
    rows = [("a\nb",), ("с\\х",), ("ё",), (None,), ("Тягач",)]
    df = spark.createDataFrame(rows, "c string")
    got = [
        r[0]
        for r in df.select(matches_any(F.col("c"), ["%a%b%", "%с\\\\х%", "%ё%", "%тягач%"])).collect()
    ]
    assert got == [True, True, False, False, False]


def test_partitioning_does_not_change_the_mart(spark, odd_dir):
    base = compare.spark_rows(jobs.corporate_payments(spark, odd_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert compare.spark_rows(jobs.corporate_payments(spark, odd_dir)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_compiled_masks_agree_with_like(spark, odd_dir):
    from functools import reduce

    from ledgermarts.functions.patterns import like_test

    masks = [m for ms in jobs.mask_ops.masks_by_list(jobs._masks(spark, odd_dir)).values() for m in ms]
    # Made-up masks covering runs, escapes, repeats and forms that must stay LIKE.
    masks += ["%a%a%", "%ab%ba%", "%\\\\%", "%x\\%y%", "%%", "%", "a%", "%a", "%a_b%", "%ёж%", "%о%о%о%"]
    comments = jobs.T.operations(spark, odd_dir).select("Comment").distinct()
    # Made-up comments for the test: overlaps, a backslash, a literal percent and NULL.
    extra = spark.createDataFrame([("aa",), ("aba",), ("abba",), ("x%y",), ("\\",), ("",), (None,), ("ооо",)], "Comment string")
    texts = comments.unionByName(extra)
    c = F.col("Comment")
    diffs = [
        F.sum((~F.coalesce(like_test(c, m), F.lit(False)).eqNullSafe(F.coalesce(c.like(spark_like_pattern(m)), F.lit(False)))).cast("int"))
        for m in masks
    ]
    row = texts.agg(reduce(lambda a, b: a + b, diffs).alias("d")).first()
    assert row["d"] == 0


def test_registered_views_answer_sql(spark, odd_dir):
    names = jobs.register_views(spark, odd_dir)
    assert {"operations", "corporate_payments", "corporate_info"} <= set(names)
    got = spark.sql("SELECT count(*) FROM corporate_payments WHERE PaymentAmt IS NOT NULL").first()[0]
    want = jobs.corporate_payments(spark, odd_dir).filter("PaymentAmt IS NOT NULL").count()
    assert got == want


def test_packaged_sql_steps_agree_with_the_account_mart(spark, odd_dir):
    steps = jobs.sql_steps(spark, odd_dir).alias("s")
    mart = jobs.corporate_account(spark, odd_dir).alias("m")
    joined = steps.join(mart, ["AccountID", "CutoffDate"])
    assert joined.count() == mart.count()
    assert joined.filter(~F.col("s.TotalAmt").eqNullSafe(F.col("m.TotalAmt"))).count() == 0


def test_compiled_masks_agree_with_like_on_random_cases(spark):
    import random

    from ledgermarts.functions.patterns import like_test

    rng = random.Random(7)
    alphabet = ["a", "b", "%", "_", "\\"]
    # Mask pieces: letters, wildcards and the three escapes (percent, underscore, backslash).
    pieces = ["a", "b", "ab", "%", "_", "\\%", "\\_", "\\\\"]

    def mask():
        body = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
        return rng.choice(["%", ""]) + body + rng.choice(["%", ""])

    masks = sorted({mask() for _ in range(300)})
    texts = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(400)})
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    c = F.col("t")
    checks = [
        F.sum((~F.coalesce(like_test(c, m), F.lit(False)).eqNullSafe(
            F.coalesce(c.like(spark_like_pattern(m)), F.lit(False)))).cast("int")).alias(f"m{i}")
        for i, m in enumerate(masks)
    ]
    row = df.agg(*checks).first()
    bad = [masks[i] for i, v in enumerate(row) if v]
    assert bad == []
