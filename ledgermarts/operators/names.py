"""Pairs of names that differ in a few letters, such as one person registered under two spellings.

Names a few edits apart become equal once as many letters are left out of each, so names
meet under what is left of them. That keeps people apart who merely share a common
surname or first name. Of long names there would be too many remainders: they are cut
into one piece more than edits allowed, and one piece must recur nearly in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermarts.functions.patterns import strip_outer_whitespace

#: Letters up to which a name is compared by leaving letters out.
SHORT = 40


def comparable(name: Column) -> Column:
    """Lower case, without outer white space and with single blanks inside; NULL if nothing is left."""
    plain = F.regexp_replace(strip_outer_whitespace(F.lower(name)), r"[ \t\n\r]+", " ")
    return F.when(plain != "", plain)


def _remainders(name: Column, edits: int) -> Column:
    """Hashes of the name with up to ``edits`` letters left out, in every way."""

    def shorter(text: Column) -> Column:
        places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)))

    found = every = F.array(name)
    for _ in range(edits):
        found = F.flatten(F.transform(found, shorter))
        every = F.concat(every, found)
    return F.array_distinct(F.transform(every, lambda text: F.xxhash64(text)))


def _pieces(names: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """``name, key``: the consecutive pieces of long names, and what stands near the place of such pieces in other names."""
    length, numbers, around = F.char_length("name"), F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))

    def piece(of_length: Column, number: Column, shift: Column) -> Column:
        start, end = (F.floor(of_length * n / (edits + 1)).cast("int") for n in (number, number + 1))
        return F.xxhash64(of_length, number, F.substr("name", start + shift + 1, end - start))

    own = F.transform(numbers, lambda number: piece(length, number, F.lit(0)))
    shifted = lambda of_length: lambda number: F.transform(around, lambda shift: piece(of_length, number, shift))
    nearby = F.flatten(F.flatten(F.transform(around, lambda other: F.transform(numbers, shifted(length + other)))))
    return names.select("name", F.explode(own).alias("key")), names.select("name", F.explode(F.array_distinct(nearby)).alias("key"))


def similar_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """``left, right, edits`` of all pairs of different ``name`` values at most ``edits`` insertions, deletions and replacements apart."""
    # Names are short but costly to expand: a fixed number of tasks keeps Spark from packing them into few.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.select("name").filter("name IS NOT NULL").repartition(tasks, "name").distinct()
    short = names.filter(F.char_length("name") <= SHORT + edits).select("name", F.explode(_remainders(F.col("name"), edits)).alias("key"))
    own, nearby = _pieces(names.filter(F.char_length("name") > SHORT), edits)
    both = [(short, short, "left < right"), (own, nearby, "left <> right")]
    # A name has hundreds of keys, which Spark's size estimate doesn't see: without the hint it would broadcast them all.
    pairs = [a.toDF("left", "key").join(b.toDF("right", "key").hint("merge"), "key").filter(different).select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")) for a, b, different in both]
    apart = F.levenshtein("left", "right", edits)
    return pairs[0].union(pairs[1]).distinct().withColumn("edits", apart).filter("edits >= 0")


def same_person_candidates(register: DataFrame, max_edits: int = 2) -> DataFrame:
    """``client_a, client_b, edits``: pairs of clients whose names are at most ``max_edits`` edits apart.

    Case and white space don't count. Each name is compared once, however many clients have it.
    """
    clients = register.select("ClientId", comparable(F.col("ClientName")).alias("name")).filter("name IS NOT NULL").distinct()
    close = similar_names(clients, max_edits)
    same = clients.select(F.col("name").alias("left"), F.col("name").alias("right"), F.lit(0).alias("edits")).distinct()
    left, right = (clients.select(F.col("ClientId").alias(c), F.col("name").alias(side)) for c, side in (("a", "left"), ("b", "right")))
    # Parquet packs names well, so a register looks small enough to broadcast long before it is: the driver would hold it all.
    both = close.union(same).join(left.hint("merge"), "left").join(right.hint("merge"), "right").filter("a < b OR (a > b AND left <> right)")
    return both.select(F.least("a", "b").alias("client_a"), F.greatest("a", "b").alias("client_b"), F.col("edits").cast("int"))
