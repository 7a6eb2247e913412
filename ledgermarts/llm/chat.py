"""Chat formatting: conversations as training windows of a token budget.

Prefix sums of the turns' sizes decide which turns a window adds. A window also
repeats the conversation's first system turn and a little history, and its loss
spans cover the texts of the assistant turns it adds, so every assistant text
is learnt once. Sizes count UTF-8 bytes, the tokens of a byte-level model.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"
#: Turn numbers whose prefix sums are added up together before they are joined to a conversation's.
STRETCH = 256


def _escaped(text: Column) -> Column:
    """``<|`` never stays as it is: one backslash more stands between its two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _escaped_role(role: Column) -> Column:
    return _escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window, as they were before formatting."""
    turns = []
    for part in text.split(START)[1:]:
        role, body = part.removesuffix("\n").removesuffix(END).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(body)))
    return turns


def format_windows(conversations: DataFrame, budget: int = 4096, history: int = 512) -> DataFrame:
    """Rows ``conv_id, window, text, repeated, loss`` that together hold every turn once as new.

    ``window`` orders a conversation's windows; the first ``repeated`` turns of
    ``text`` are context from earlier windows; ``loss`` lists start and length,
    in code points, of the texts to learn. A window holds at most ``budget``
    bytes, unless the system turn leaves too little room or a single turn is
    longer: turns are never cut.

    Turns are ordered by number (null first), then role, then text; repeated
    rows are repeated turns. Null roles and texts count as empty, and rows
    without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _escaped_role(role), F.lit("\n"))
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.floor(F.coalesce(F.col("turn").cast("double"), F.lit(-1.0)) / STRETCH).alias("stretch"),
        "turn", role.alias("role"), text.alias("raw"), head.alias("head"), _escaped(text).alias("body"),
    ).withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    turns = turns.withColumn("cost", F.octet_length("piece").cast("long"))

    inside = Window.partitionBy("conv", "stretch").orderBy("turn", "role", "raw").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("nth", F.count("*").over(inside)).withColumn("end", F.sum("cost").over(inside))
    before = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv", "stretch").agg(F.sum("cost").alias("c"), F.count("*").alias("n"))
    totals = totals.select("conv", "stretch", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c0"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"))
    turns = turns.join(totals, ["conv", "stretch"]).select(
        "conv", (F.col("n0") + F.col("nth")).alias("nth"), (F.col("c0") + F.col("end")).alias("end"), "cost", "role", "head", "body", "piece"
    ).withColumn("start", F.col("end") - F.col("cost"))

    system = turns.filter("role = 'system'").groupBy("conv").agg(F.min(F.struct("nth", "start", "cost", "role", "head", "body", "piece")).alias("system"))
    turns = turns.join(system, "conv", "left")
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.cost", F.lit(0)), F.lit(history), F.lit(1))
    turns = turns.withColumn("room", room).withColumn("page", F.expr("(end - 1) div room"))

    page = Window.partitionBy("conv", "page")
    crosses = F.col("start") < F.col("page") * F.col("room")
    turns = turns.withColumn("page_end", F.max("end").over(page))
    turns = turns.withColumn("part", (~crosses | (F.max(F.when(crosses, F.col("page_end") - F.col("start"))).over(page) <= F.col("room"))).cast("int"))
    new = turns.withColumn("first", F.min("start").over(Window.partitionBy("conv", "page", "part")))

    shown = ["role", "head", "body", "piece"]
    windows = new.groupBy("conv", "page", "part", "first").agg(F.first("system").alias("system"), F.first("room").alias("room"))
    near = turns.filter(F.col("cost") <= history).select(
        "conv", "nth", "start", "end", *shown, F.explode(F.sequence(F.expr("end div room"), F.expr(f"(start + {history}) div room"))).alias("near")
    )
    past = windows.select("conv", "page", "part", "first", F.expr("first div room").alias("near")).join(near, ["conv", "near"])
    past = past.filter((F.col("end") <= F.col("first")) & (F.col("start") >= F.col("first") - history))
    kept = windows.filter(F.col("system.start") < F.least(F.col("first") - history, F.col("first")))
    oversized = windows.filter((F.col("system.start") >= F.col("first") - history) & (F.col("system.start") < F.col("first")) & (F.col("system.cost") > history))
    kept = kept.union(oversized)

    key = ["conv", "page", "part"]
    rows = (
        new.select(*key, F.lit(2).alias("kind"), "nth", *shown)
        .union(past.select(*key, F.lit(1), "nth", *shown))
        .union(kept.select(*key, F.lit(0), "system.nth", *[f"system.{c}" for c in shown]))
    )
    so_far = Window.partitionBy(*key).orderBy("kind", "nth").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.sum(F.char_length("piece")).over(so_far) - F.char_length("piece") + F.char_length("head")
    learnt = F.when((F.col("kind") == 2) & (F.col("role") == "assistant"), F.struct(offset.alias("start"), F.char_length("body").cast("long").alias("length")))
    rows = rows.withColumn("loss", learnt)
    joined = rows.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("kind", "nth", "piece"))).alias("pieces"),
        F.count(F.when(F.col("kind") < 2, 1)).alias("repeated"),
        F.array_sort(F.collect_list("loss")).alias("loss"),
    )
    return joined.select(
        F.when(F.col("conv") != "", F.col("conv").cast("long")).alias("conv_id"),
        (F.col("page") * 2 + F.col("part")).alias("window"),
        F.array_join("pieces.piece", "").alias("text"),
        "repeated",
        "loss",
    )
