"""Matching comments with any number of masks: an inverted index from short pieces of text to masks.

Whatever a mask matches contains the mask's fixed text, so also any piece of it.
Each mask is filed under one piece of up to three characters, the one that fewest
masks have. A comment meets only the masks filed under its own pieces, and
``LIKE`` decides. Masks stay a table: none of this passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a piece; masks with less fixed text are filed under shorter ones.
PIECE = 3


def like_pattern(mask: Column) -> Column:
    """A mask in the form that Spark accepts: no backslash before an ordinary character or at the end."""
    closed = F.regexp_replace(mask, r"(?s)^((?:[^\\]|\\.)*)\\$", r"$1\\\\")
    return F.regexp_replace(closed, r"(?s)(\\[%_\\])|\\([^%_\\])", "$1$2")


def pieces(text: Column, size: int) -> Column:
    """The different runs of ``size`` characters in ``text``; an empty one if ``size`` is 0."""
    if size == 0:
        return F.array(F.lit(""))
    letters = F.split(text, "")
    runs = letters
    for shift in range(1, size):  # runs reaching past the end become null
        runs = F.zip_with(runs, F.slice(letters, shift + 1, F.char_length(text)), lambda run, letter: F.concat(run, letter))
    return F.filter(F.array_distinct(runs), lambda run: run != "")


def mask_index(masks: DataFrame) -> DataFrame:
    """``pattern, size, piece``: each different mask in Spark's form with the piece it is filed under."""
    patterns = masks.select(like_pattern(F.col("mask_string")).alias("pattern")).distinct()
    runs = F.regexp_extract_all("pattern", F.lit(r"(?s)((?:\\.|[^%_\\])+)"), F.lit(1))
    runs = F.transform(runs, lambda run: F.regexp_replace(run, r"(?s)\\(.)", "$1"))
    longest = F.coalesce(F.array_max(F.transform(runs, F.char_length)), F.lit(0))
    sized = patterns.select("pattern", runs.alias("runs"), F.least(longest, F.lit(PIECE)).alias("size"))
    found = [F.when(F.col("size") == n, F.array_distinct(F.flatten(F.transform("runs", lambda run: pieces(run, n))))) for n in range(1, PIECE + 1)]
    rows = sized.select("pattern", "size", F.explode(F.coalesce(*found, F.array(F.lit("")))).alias("piece"))
    shared = rows.groupBy("size", "piece").agg(F.count("*").alias("masks"))
    rarest = F.min(F.struct("masks", "piece"))["piece"].alias("piece")
    return rows.join(shared, ["size", "piece"]).groupBy("pattern", "size").agg(rarest)


def matching_masks(comments: DataFrame, masks: DataFrame, text: str = "Comment") -> DataFrame:
    """``comments`` once for each row of ``masks`` that its ``text`` matches, with that row's ``id`` and ``list_num``.

    ``comments`` should hold different texts. Candidates travel as a hash of
    the text; texts that share a hash only meet each other's candidates, and ``LIKE``
    still decides on the text itself.
    """
    index = mask_index(masks)
    sizes = [row[0] for row in index.select("size").distinct().collect()]
    key = F.xxhash64(text)
    spread = comments.select(key.alias("key"), F.explode(F.concat(F.array().cast("array<string>"), *[pieces(F.col(text), n) for n in sizes])).alias("piece"))
    candidates = spread.join(index, "piece").select("key", "pattern").distinct()
    matched = comments.withColumn("key", key).join(candidates, "key").filter(F.call_function("like", F.col(text), F.col("pattern")))
    rows = masks.select("id", "list_num", like_pattern(F.col("mask_string")).alias("pattern"))
    return matched.join(rows, "pattern").select(*comments.columns, "id", "list_num")
