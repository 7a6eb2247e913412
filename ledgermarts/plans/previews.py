"""What a change to the mask lists would do to the payments mart, before it is made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermarts.functions.money import to_money
from ledgermarts.operators.masks import FOOD_LIST, VEHICLE_LIST, with_mask_flags
from ledgermarts.operators.measures import converted_postings, legs
from ledgermarts.sources.tables import spread_large_input, spread_small_input


def changed_masks(masks: DataFrame, add: list[tuple[int, str]], drop: list[tuple[int, str]]) -> DataFrame:
    """The mask table without the (list, mask) pairs of ``drop``, in all their repeats, and with those of ``add``."""
    spark = masks.sparkSession
    rows = [(list_num, -1, mask, -1 - i) for i, (list_num, mask) in enumerate(add)]
    added = spark.createDataFrame(rows, "list_num int, position int, mask_string string, id long")
    dropped = spark.createDataFrame(drop, "list_num int, mask_string string")
    return masks.join(dropped, ["list_num", "mask_string"], "left_anti").select(*added.columns).union(added)


def mask_change_preview(postings: DataFrame, rates: DataFrame, masks: DataFrame, changed: DataFrame) -> DataFrame:
    """Cells of the payments mart that differ between two mask tables: ``AccountID, CutoffDate, measure, current_amt, new_amt``.

    Both values come out of one aggregation over the postings.
    """
    converted = converted_postings(spread_small_input(postings.select("AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment")), rates)
    flagged = with_mask_flags(converted, masks, {"vehicle_now": VEHICLE_LIST, "food_now": FOOD_LIST})
    flagged = with_mask_flags(flagged, changed, {"vehicle_new": VEHICLE_LIST, "food_new": FOOD_LIST})
    flags = ["vehicle_now", "food_now", "vehicle_new", "food_new"]
    flagged = spread_large_input(flagged.select("AccountDB", "AccountCR", "DateOp", "value", *flags), postings)
    rows = legs(flagged).filter("AccountID IS NOT NULL")

    def total(counts) -> Column:
        return to_money(F.sum(F.when(counts, F.col("value"))))

    sums = rows.groupBy("AccountID", F.col("DateOp").alias("CutoffDate")).agg(
        F.max("is_out").alias("paid_out"),
        *[total(F.col("is_out") & ~F.col(f"vehicle_{when}")).alias(f"cars_{when}") for when in ("now", "new")],
        *[total(~F.col("is_out") & F.col(f"food_{when}")).alias(f"fed_{when}") for when in ("now", "new")],
    )
    cells = [F.struct(F.lit(name).alias("measure"), F.col(f"{c}_now").alias("current_amt"), F.col(f"{c}_new").alias("new_amt")) for name, c in (("CarsAmt", "cars"), ("FoodAmt", "fed"))]
    found = sums.filter("paid_out").select("AccountID", "CutoffDate", F.explode(F.array(*cells)).alias("cell")).select("AccountID", "CutoffDate", "cell.*")
    return found.filter(~F.col("current_amt").eqNullSafe(F.col("new_amt")))
