"""SQL LIKE masks over payment comments.

A mask list is a short, caller-supplied parameter table. Masks are inlined as
literal ``LIKE`` tests, so matching runs inside whole-stage codegen on every
row with no join, and Catalyst turns ``%word%`` into a fast substring test.

Semantics: ``%`` matches any run of characters (newlines included), ``_``
exactly one, and a backslash makes the next character literal. Matching is
case-sensitive on exact code points. A NULL comment matches nothing.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a mask entry: blank, tab, newline, carriage return.
OUTER_WHITESPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"

# A mask whose escapes are all well formed: a backslash only before %, _ or a backslash.
WELL_FORMED_ESCAPES = r"^(?:[^\\]|\\[%_\\])*$"


#: Longer mask lists are searched as one constant array instead of a test per mask.
INLINE_MASKS = 200


def strip_outer_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def spark_like_pattern(mask: str) -> str:
    """Rewrite a mask so Spark accepts it with the same meaning.

    Spark rejects a backslash before an ordinary character; under the mask
    rules that pair means the character itself, so the backslash is dropped.
    A trailing lone backslash means a literal backslash.
    """
    out = []
    i = 0
    while i < len(mask):
        ch = mask[i]
        if ch == "\\":
            if i + 1 == len(mask):
                out.append("\\\\")
                i += 1
                continue
            nxt = mask[i + 1]
            out.append(ch + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def mask_segments(mask: str) -> list[str] | None:
    """Literal runs between the ``%`` wildcards of a mask wrapped in ``%``.

    Returns None when the mask is not of that simple form (it has a ``_``
    wildcard, or does not both start and end with an unescaped ``%``); such
    masks are matched with Spark's LIKE.
    """
    runs, current, i = [], [], 0
    wildcard_at = []
    while i < len(mask):
        ch = mask[i]
        if ch == "\\":
            current.append(mask[i + 1] if i + 1 < len(mask) else "\\")
            i += 2
            continue
        if ch == "_":
            return None
        if ch == "%":
            wildcard_at.append(i)
            runs.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    runs.append("".join(current))
    if not wildcard_at or wildcard_at[0] != 0 or wildcard_at[-1] != len(mask) - 1:
        return None
    return [r for r in runs if r]


def like_test(text: Column, mask: str) -> Column:
    """``text LIKE mask`` with the same result, in the cheapest form Spark evaluates.

    A mask ``%a%`` becomes a substring test and ``%a%b%`` an ordered search
    for ``a`` then ``b`` after it (the leftmost match of each run leaves the
    most room for the rest, so this is exact). Other masks use LIKE.
    """
    runs = mask_segments(mask)
    if runs is None:
        return text.like(spark_like_pattern(mask))
    if not runs:
        return text.isNotNull()
    found = None
    start = F.lit(1)
    for run in runs:
        at = F.call_function("locate", F.lit(run), text, start)
        found = at > 0 if found is None else found & (at > 0)
        start = at + F.lit(len(run))
    if len(runs) == 1:
        return text.contains(runs[0])
    return found


def _constant(values: list, data_type: str) -> Column:
    """A constant array as one expression, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def matches_any(text: Column, masks: list[str]) -> Column:
    """True if ``text`` matches at least one mask; false for NULL text or no masks."""
    if not masks:
        return F.lit(False)
    if len(masks) > INLINE_MASKS:
        runs = [mask_segments(m) for m in masks]
        words = [r[0] for r in runs if r is not None and len(r) == 1]
        others = [spark_like_pattern(m) for m, r in zip(masks, runs) if r is None or len(r) != 1]
        tests = [
            F.exists(_constant(words, "array<string>"), lambda w: F.contains(text, w)),
            F.exists(_constant(others, "array<string>"), lambda m: F.call_function("like", text, m)),
        ]
    else:
        tests = [like_test(text, m) for m in masks]
    while len(tests) > 1:  # a balanced tree keeps the expression shallow
        tests = [reduce(lambda a, b: a | b, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return F.coalesce(tests[0], F.lit(False))


def matched_mask_ids(text: Column, masks: list[tuple[int, str]]) -> Column:
    """Array of the ids of all masks that ``text`` matches (empty for NULL text)."""
    if not masks:
        return F.array().cast("array<bigint>")
    if len(masks) > INLINE_MASKS:
        patterns = _constant([{"id": i, "mask": spark_like_pattern(m)} for i, m in masks], "array<struct<id: bigint, mask: string>>")
        matching = F.filter(patterns, lambda p: F.coalesce(F.call_function("like", text, p["mask"]), F.lit(False)))
        return F.transform(matching, lambda p: p["id"])
    hits = [F.when(F.coalesce(like_test(text, m), F.lit(False)), F.lit(i).cast("bigint")) for i, m in masks]
    return F.array_compact(F.array(*hits))
