"""Comment masks: the mask table and the pattern semi and anti joins.

Mask lists arrive as one comma-separated text per list. The mask table has one
row per entry, with its 0-based position among the kept entries of its list
and an id built from list number and position, so ids never depend on
partitioning. A few masks are inlined as literal ``LIKE`` tests (see
``ledgermarts.functions.patterns``), so matching needs no join. More of them
stay a table and are matched through an index (``ledgermarts.operators.mask_index``).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgermarts.functions.patterns import (
    INLINE_MASKS,
    WELL_FORMED_ESCAPES,
    matched_mask_ids,
    matches_any,
    strip_outer_whitespace,
)
from ledgermarts.operators.mask_index import matching_masks

VEHICLE_LIST = 1
FOOD_LIST = 2

# Latin letters and the Cyrillic letters that look like them.
LOOK_ALIKES = str.maketrans("abcehkmoptxy", "авсенкмортху")


def mask_entries(mask_lists: DataFrame) -> DataFrame:
    """One row per non-empty stripped entry: list_num, position, mask_string."""
    kept = F.filter(
        F.transform(F.split(F.col("list_text"), ","), strip_outer_whitespace),
        lambda e: e != "",
    )
    return mask_lists.select(
        F.col("list_num").cast("int").alias("list_num"),
        F.posexplode(kept).alias("position", "mask_string"),
    ).select("list_num", F.col("position").cast("int").alias("position"), "mask_string")


def mask_table(mask_lists: DataFrame) -> DataFrame:
    """Mask entries with a stable id: list number in the high 32 bits, position below."""
    return mask_entries(mask_lists).select(
        "list_num",
        "position",
        "mask_string",
        (F.shiftleft(F.col("list_num").cast("bigint"), 32) + F.col("position")).alias("id"),
    )


def invalid_masks(mask_lists: DataFrame) -> DataFrame:
    """Entries that would fail or misbehave as LIKE patterns, one row per reason."""
    entries = mask_entries(mask_lists)
    first_seen = entries.groupBy("list_num", "mask_string").agg(F.min("position").alias("first_pos"))
    flagged = entries.join(first_seen, ["list_num", "mask_string"]).select(
        "list_num",
        "position",
        "mask_string",
        F.array_compact(
            F.array(
                F.when(~F.col("mask_string").rlike(WELL_FORMED_ESCAPES), F.lit("bad_escape")),
                F.when(
                    ~(F.col("mask_string").startswith("%") & F.col("mask_string").endswith("%")),
                    F.lit("not_wrapped"),
                ),
                F.when(F.col("first_pos") < F.col("position"), F.lit("duplicate")),
            )
        ).alias("reasons"),
    )
    return flagged.select(
        "list_num", "position", "mask_string", F.explode("reasons").alias("reason")
    )


def masks_by_list(masks: DataFrame) -> dict[int, list[str]]:
    """Every list's masks in position order, for lists known to be short."""
    rows = masks.select("list_num", "position", "mask_string").collect()
    out: dict[int, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["list_num"], r["position"])):
        out.setdefault(r["list_num"], []).append(r["mask_string"])
    return out


def few_masks(masks: DataFrame) -> list[tuple[int, int, str]] | None:
    """All masks as (id, list_num, mask_string), or None if they are too many to inline."""
    rows = masks.select("id", "list_num", "mask_string").limit(INLINE_MASKS + 1).collect()
    return sorted(tuple(r) for r in rows) if len(rows) <= INLINE_MASKS else None


def _of_list(rows: list[tuple[int, int, str]], list_num: int) -> list[str]:
    return [mask for _, number, mask in rows if number == list_num]


def with_mask_flags(postings: DataFrame, masks: DataFrame, flags: dict[str, int], comment: str = "Comment") -> DataFrame:
    """Add one column per entry of ``flags``: whether the comment matches a mask of that list; false for NULL comments."""
    few = few_masks(masks)
    if few is not None:
        return postings.withColumns({name: matches_any(F.col(comment), _of_list(few, number)) for name, number in flags.items()})
    comments = postings.select(F.col(comment).alias("matched_comment")).filter("matched_comment IS NOT NULL").distinct()
    wanted = masks.filter(F.col("list_num").isin(*flags.values()))
    found = matching_masks(comments, wanted, "matched_comment").groupBy("matched_comment").agg(F.collect_set("list_num").alias("matched_lists"))
    joined = postings.join(found, F.col(comment) == F.col("matched_comment"), "left")
    tests = {name: F.coalesce(F.array_contains("matched_lists", number), F.lit(False)) for name, number in flags.items()}
    return joined.withColumns(tests).drop("matched_comment", "matched_lists")


def mask_semi_join(postings: DataFrame, masks: DataFrame, list_num: int, comment: str = "Comment") -> DataFrame:
    """Postings whose comment matches at least one mask of the list, each kept once."""
    return with_mask_flags(postings, masks, {"matches_list": list_num}, comment).filter("matches_list").drop("matches_list")


def mask_anti_join(postings: DataFrame, masks: DataFrame, list_num: int, comment: str = "Comment") -> DataFrame:
    """Postings whose comment matches no mask of the list; NULL comments are kept."""
    return with_mask_flags(postings, masks, {"matches_list": list_num}, comment).filter("NOT matches_list").drop("matches_list")


def _comment_counts(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("Comment").isNotNull()).groupBy("Comment").agg(F.count(F.lit(1)).alias("postings"))


def mask_hit_counts(postings: DataFrame, masks: DataFrame) -> DataFrame:
    """Per mask: postings and distinct comments it matches, masks without hits included.

    Postings are first counted per distinct comment (partial aggregation), so
    each comment is matched once; the ids of the matching masks are then summed per mask.
    """
    counts = _comment_counts(postings)
    few = few_masks(masks)
    if few is not None:
        matched = counts.select(F.explode(matched_mask_ids(F.col("Comment"), [(i, m) for i, _, m in few])).alias("id"), "postings")
    else:
        matched = matching_masks(counts, masks)
    hits = matched.groupBy("id").agg(F.sum("postings").alias("postings"), F.count(F.lit(1)).alias("comments"))
    return masks.join(hits, "id", "left").select(
        "list_num",
        "position",
        "mask_string",
        F.coalesce(F.col("postings"), F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce(F.col("comments"), F.lit(0)).cast("bigint").alias("comments"),
    )


def folded(text: str) -> str:
    """Composed accents, lower case, and Cyrillic letters for Latin look-alikes."""
    return unicodedata.normalize("NFC", text).lower().translate(LOOK_ALIKES)


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(folded)


def missed_mask_matches(postings: DataFrame, masks: DataFrame) -> DataFrame:
    """Comments that no mask of a list matches, but that one would if letter case and look-alikes didn't count.

    Spark has no function for composing accents, so distinct comments are
    folded in Arrow batches.
    """
    counts = _comment_counts(postings).withColumn("plain", _folded("Comment"))
    few = few_masks(masks)
    if few is None:
        found = matching_masks(counts, masks.withColumn("mask_string", _folded("mask_string")), "plain")
        found = found.select("list_num", "Comment", "postings").distinct()
        return found.join(matching_masks(counts, masks), ["list_num", "Comment"], "left_anti")
    missed = []
    for list_num in sorted({number for _, number, _ in few}):
        entries = _of_list(few, list_num)
        plain = matches_any(F.col("plain"), [folded(m) for m in entries])
        missed.append(F.when(plain & ~matches_any(F.col("Comment"), entries), F.lit(list_num)))
    lists = F.array_compact(F.array(*missed)).cast("array<int>")
    return counts.select(F.explode(lists).alias("list_num"), "Comment", "postings")
