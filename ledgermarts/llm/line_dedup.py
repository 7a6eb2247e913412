"""Fuzzy removal of repeated lines.

A changed word flips many bits of a short line's SimHash, so normalised lines get
several, each of four neighbouring words. A changed word spoils those that it
takes part in and the others stay equal. Lines that share one are candidates,
whose edit similarity decides.
Of each connected group of similar lines one occurrence stays.

Everything is expressed in DataFrame functions and runs inside Spark's engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.buckets import similar_groups
from ledgermarts.llm.storage import RunTables

#: SimHashes of a line by which it meets others.
BLOCKS = 8
#: Smallest word hashes kept of a line, and the percentage of them that similar lines must at least share.
SKETCH, SHARED = 16, 30
#: Characters up to which the edit distance of two lines is computed at once; longer lines are compared part by part.
WHOLE = 4096
#: Characters of a part, and those at its end that must recur in the other line.
PART, ANCHOR = 512, 24


def normalised(line: Column) -> Column:
    """Lower-case letters, with a blank for anything between them: numbers and punctuation don't count."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))


def _lines(docs: DataFrame, min_words: int, min_chars: int) -> DataFrame:
    """One row per line that is long enough: ``doc, doc_id, pos, size, words, line`` (a hash of its normal form).

    Texts are hashed, normalised and split before the lines are spread over
    rows, so that a long text isn't read again for each of its lines. ``words``
    is empty for lines that are only compared for equality. In scripts that
    take three bytes a character, many of them written without blanks, every
    character counts as a word.
    """
    normal = F.regexp_replace(F.lower("text"), r"[^\p{L}\n]+", " ")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", F.split(normal, "\n").alias("lines"))
    rows = texts.select("doc", "doc_id", F.posexplode_outer("lines").alias("pos", "normal")).withColumn("normal", F.trim("normal"))
    # A filter on the words themselves would split every line twice, once below the projection.
    enough_words = F.col("normal").rlike(f"^[^ ]+(?: [^ ]+){{{max(min_words, 1) - 1}}}")
    enough_chars = F.char_length("normal") >= min_chars
    dense = enough_chars & (F.octet_length("normal") > 2 * F.char_length("normal"))
    words = F.when(dense, F.split(F.replace("normal", F.lit(" "), F.lit("")), "")).when(enough_words, F.split("normal", " ")).otherwise(F.array().cast("array<string>"))
    return rows.filter(enough_chars | enough_words).withColumn("size", F.char_length("normal")).withColumn("words", words).withColumn("line", F.xxhash64("normal"))


def line_hashes(lines: DataFrame) -> DataFrame:
    """``doc_id, doc, pos, line, size, blocks, sketch``: length, SimHashes and smallest word hashes of each line.

    The words with the smallest hashes each start a window of four words, where
    they first occur; the line's end is followed by its start. A bit of a window's
    SimHash is 1 if most of its words' hashes have it. ``blocks`` is empty for
    lines without words to compare. If a share ``s`` of both lines' windows is
    equal, they miss each other with a probability of about ``2 * (1 - s) ** BLOCKS`` at most.
    """

    def simhash(start: Column) -> Column:
        at = F.array_position("hashes", start).cast("int") - 1
        b, c, d = (F.get("hashes", (at + k) % F.size("hashes")) for k in (1, 2, 3))
        return start.bitwiseAND(b).bitwiseAND(c.bitwiseOR(d)).bitwiseOR(c.bitwiseAND(d).bitwiseAND(start.bitwiseOR(b)))

    hashed = lines.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    least = hashed.withColumn("least", F.slice(F.sort_array(F.array_distinct("hashes")), 1, SKETCH))
    blocks = F.array_distinct(F.transform(F.slice("least", 1, BLOCKS), simhash))
    sketch = F.transform("least", lambda word: word.bitwiseAND(2**31 - 1).cast("int"))
    return least.select("doc_id", "doc", "pos", "line", "size", blocks.alias("blocks"), sketch.alias("sketch"))


def distinct_lines(hashed: DataFrame) -> DataFrame:
    """``line, blocks, sketch, size, n, first``: each distinct line with its occurrences and first place."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc", "pos")
    return hashed.groupBy("line").agg(F.first("blocks").alias("blocks"), F.first("sketch").alias("sketch"), F.max("size").alias("size"), F.count("*").alias("n"), F.min(place).alias("first"))


def _aligned_distance(a: str, b: str, reach: Column) -> Column:
    """An upper bound of the edit distance of two long texts, computed part by part.

    A part ends where the text after it recurs in the other line, at most
    ``reach`` characters from the place that the last part leads to, so parts
    follow text that was inserted or removed. Where nothing recurs the part
    grows, up to ``WHOLE`` characters. The parts' distances add up to at least
    the whole distance, so nothing dissimilar passes.
    """
    left, right = F.col(a), F.col(b)

    def apart(x: Column, y: Column) -> Column:
        return F.when(x == y, 0).otherwise(F.levenshtein(x, y))

    def step(state: Column, i: Column) -> Column:
        end = i * PART
        anchor = F.substr(left, end + 1, F.lit(ANCHOR))
        straight = state["b"] + end - state["a"]
        start = F.greatest(state["b"], straight - reach)
        found = F.call_function("locate", anchor, F.substr(right, start + 1, straight + reach + ANCHOR - start))
        other = F.when(F.substr(right, straight + 1, F.lit(ANCHOR)) == anchor, straight).when(found > 0, start + found - 1)
        other = F.coalesce(other, F.when(end - state["a"] >= WHOLE, F.least(straight, F.char_length(right))))
        part = apart(F.substr(left, state["a"] + 1, end - state["a"]), F.substr(right, state["b"] + 1, other - state["b"]))
        return F.when(other.isNull(), state).otherwise(F.struct(end.alias("a"), other.alias("b"), (state["distance"] + part).alias("distance")))

    ends = F.sequence(F.lit(1), F.greatest(F.lit(1), ((F.char_length(left) - 1) / PART).cast("int")))
    begin = F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("distance"))
    rest = lambda state: state["distance"] + apart(F.substr(left, state["a"] + 1), F.substr(right, state["b"] + 1))
    return F.aggregate(ends, begin, step, rest)


def _edit_similar(a: str, b: str, percent: int) -> Column:
    """Whether the edit distance is small enough for the longer text."""
    longer = F.greatest(F.char_length(a), F.char_length(b))
    most = F.floor((100 - percent) * longer / 100).cast("int")
    near = F.when(longer <= WHOLE, F.call_function("levenshtein", F.col(a), F.col(b), most) >= 0).otherwise(_aligned_distance(a, b, most) <= most)
    return (F.col(a) == F.col(b)) | near


def dedup_lines(docs: DataFrame, min_words: int = 5, percent: int = 80, min_chars: int = 10) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one, exactly or nearly.

    Lines are similar if their normal forms have an edit similarity of at least
    ``percent`` / 100; those that share few whole words are not compared. Of a group the occurrence in the smallest ``doc_id`` (null
    last), then the earliest line, stays. Lines of fewer than ``min_words`` words
    are repeats only if their normal forms are equal, and stay if these have fewer
    than ``min_chars`` characters. A document that loses all its lines is dropped; null and empty
    texts stay as they are. Rows equal in id and text are one document: they
    keep the same lines. Columns keep their names and order.
    """
    tables = RunTables(docs.sparkSession, "line-dedup")
    lines = tables.put(line_hashes(_lines(docs, min_words, min_chars)), "lines")
    hashes = tables.put(distinct_lines(lines), "distinct-lines")

    members = hashes.select(F.explode("blocks").alias("bucket"), F.col("line").alias("node"), "size")

    def confirm(pairs: DataFrame) -> DataFrame:
        sizes = hashes.select("line", "size", "sketch")
        sized = pairs.join(sizes.toDF("a", "left", "left_words"), "a").join(sizes.toDF("b", "right", "right_words"), "b")
        near_sizes = 100 * F.least("left", "right") >= percent * F.greatest("left", "right")
        shared = F.size(F.array_intersect("left_words", "right_words"))
        common_words = 100 * shared >= SHARED * F.least(F.size("left_words"), F.size("right_words"))
        pairs = tables.put(sized.filter(near_sizes & common_words).select("a", "b"), "candidates")
        named = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        places = tables.put(hashes.join(named, "line").select("line", "first.doc", "first.pos"), "candidate-places")
        holders = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text").join(places.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
        texts = holders.join(places, "doc").select("line", normalised(F.get(F.split("text", "\n"), F.col("pos"))).alias("normal"))
        texts = tables.put(texts, "candidate-lines")
        # The pairs are few bytes but much work: without a number Spark would put them in one task.
        spread = pairs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
        both = spread.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        return both.filter(_edit_similar("left", "right", percent)).select("a", "b")

    groups = similar_groups(members, confirm, percent, tables)
    grouped = hashes.join(groups.toDF("line", "component"), "line", "left").withColumn("component", F.coalesce("component", "line"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("n")).filter("n > 1").drop("n")
    repeated = tables.put(grouped.join(firsts, "component").select("line", F.col("stays.doc").alias("stays_doc"), F.col("stays.pos").alias("stays_pos")), "repeated-lines")

    gone = lines.select("doc", "pos", "line").join(repeated, "line").filter("doc <> stays_doc OR pos <> stays_pos")
    gone = gone.groupBy("doc").agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"), F.split("text", "\n").alias("lines"))
    rows = rows.join(tables.put(gone, "removed-lines"), "doc", "left")
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), "gone"),
        F.concat("gone", F.array(F.size("lines"))),
        lambda last, following: F.slice("lines", last + 2, following - last - 1),
    )
    rows = rows.withColumn("kept", F.flatten(runs)).filter("kept IS NULL OR size(kept) > 0")
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
