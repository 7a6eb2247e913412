"""Exchange-rate operators: quote days, validity periods and the as-of join.

Rates form a step function per currency. The as-of join expands that step
function into a daily calendar, one row per currency and day from the
currency's first quote up to the last quote date of the whole table (the
horizon). A posting then needs a single equality lookup on
``(Currency, min(DateOp, horizon))``: beyond the horizon no currency has a
newer quote, so the horizon day carries each currency's latest rate. The
calendar's size depends on the rate history, never on the number of
postings; it is computed before the calendar is broadcast. When the history
is long (or holds a stray far-off date), the calendar is first cut to the
days the postings span. If it is still too large, quotes are kept in ranges of
days instead: one row per currency and range holds the quotes of its days and the last one
before them, and a posting picks its quote inside the row of its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest rate calendar (currency-days) shipped to every executor as a broadcast.
CALENDAR_BROADCAST_ROWS = 2_000_000

# Largest per-currency table (one row per currency) shipped as a broadcast.
CURRENCY_BROADCAST_ROWS = 100_000

# Days of a range in which the quotes of a long history are kept together.
RANGE_DAYS = 64

# Tasks over which the postings of one currency and range are spread.
RANGE_PARTS = 16

POSTING_COLUMNS = ["AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment"]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def quote_days(rates: DataFrame) -> DataFrame:
    """One row per currency and quote date; Rate is the largest non-NULL quote of the day."""
    return (
        rates.filter(F.col("Currency").isNotNull() & F.col("RateDate").isNotNull())
        .groupBy("Currency", "RateDate")
        .agg(F.max("Rate").alias("Rate"))
    )


def validity_periods(rates: DataFrame) -> DataFrame:
    """Rate in force from each quote date until the day before the currency's next quote."""
    w = Window.partitionBy("Currency").orderBy("RateDate")
    return quote_days(rates).select(
        "Currency",
        F.col("RateDate").alias("valid_from"),
        F.date_sub(F.lead("RateDate").over(w), 1).alias("valid_to"),
        "Rate",
    )


def _first_quotes(rates: DataFrame) -> DataFrame:
    return quote_days(rates).groupBy("Currency").agg(F.min("RateDate").alias("first"), F.max("RateDate").alias("last"))


def rate_summary(rates: DataFrame) -> tuple:
    """The last quote date of the table, None without dated quotes, and the rows of the daily calendar up to it."""
    epoch_days = F.unix_date(F.max("last")).cast("long") + 1
    rows = F.count("*") * epoch_days - F.sum(F.unix_date("first").cast("long"))
    horizon, size = _first_quotes(rates).agg(F.max("last"), rows).first()
    return horizon, size or 0


def clamped_calendar_rows(rates: DataFrame, lo, hi) -> int:
    """Rows of the daily calendar on the days ``lo`` .. ``hi``."""
    days = F.datediff(F.lit(hi), F.greatest("first", F.lit(lo))) + 1
    return _first_quotes(rates).agg(F.sum(F.greatest(days, F.lit(0)))).first()[0] or 0


def rate_calendar(rates: DataFrame, horizon, lo=None, hi=None) -> DataFrame:
    """One row per currency and day with the rate in force.

    Days run from the currency's first quote (or ``lo`` if later) to
    ``horizon`` (or ``hi`` if earlier).
    """
    periods = validity_periods(rates)
    first_day = F.col("valid_from") if lo is None else F.greatest(F.col("valid_from"), F.lit(lo))
    last_day = F.coalesce(F.col("valid_to"), F.lit(horizon))
    if hi is not None:
        last_day = F.least(last_day, F.lit(hi))
    return (
        periods.select("Currency", first_day.alias("d0"), last_day.alias("d1"), "Rate", "valid_from")
        .filter(F.col("d0") <= F.col("d1"))
        .select(
            "Currency",
            F.explode(F.sequence(F.col("d0"), F.col("d1"))).alias("rate_day"),
            "Rate",
            F.col("valid_from").alias("RateDate"),
        )
    )


def _range_of(day) -> Column:
    return F.floor(F.unix_date(day) / RANGE_DAYS).cast("int")


def quote_ranges(rates: DataFrame, horizon, lo=None, hi=None) -> DataFrame:
    """One row per currency and range of days with its quotes by date, the first carried over from earlier ranges.

    Ranges outside ``lo`` .. ``hi`` are left out.
    """
    last = F.coalesce(F.col("valid_to"), F.lit(horizon))
    begin, end = _range_of(F.col("valid_from")), _range_of(last if hi is None else F.least(last, F.lit(hi)))
    if lo is not None:
        begin = F.greatest(begin, _range_of(F.lit(lo)))
    spans = validity_periods(rates).select("Currency", "valid_from", "Rate", begin.alias("begin"), end.alias("end")).filter("begin <= end")
    return (
        spans.select("Currency", F.explode(F.sequence("begin", "end")).alias("days"), F.struct("valid_from", "Rate").alias("quote"))
        .groupBy("Currency", "days")
        .agg(F.array_sort(F.collect_list("quote")).alias("quotes"))
    )


def _join_ranges(postings: DataFrame, ranges: DataFrame, lookup_day: Column, cols: list[str]) -> DataFrame:
    """Postings with the last quote up to ``lookup_day``. Each range is repeated for several tasks that share its postings."""
    spread = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(RANGE_PARTS - 1))).alias("part"))
    looking = postings.alias("p").select("p.*", lookup_day.alias("lookup_day"))
    part = F.pmod(F.xxhash64(*[F.col(f"l.{c}") for c in cols]), F.lit(RANGE_PARTS)).cast("int")
    joined = looking.alias("l").join(
        spread.alias("r"),
        (F.col("l.Currency") == F.col("r.Currency")) & (_range_of(F.col("lookup_day")) == F.col("r.days")) & (part == F.col("r.part")),
    )
    quote = F.try_element_at(F.filter("quotes", lambda q: q["valid_from"] <= F.col("lookup_day")), F.lit(-1))
    found = joined.select(*[F.col(f"l.{c}") for c in cols], quote.alias("found_quote")).filter("found_quote IS NOT NULL")
    return found.select(*cols, F.col("found_quote.Rate").alias("Rate"), F.col("found_quote.valid_from").alias("RateDate"))


def asof_rate_join(postings: DataFrame, rates: DataFrame, ties: str = "max") -> DataFrame:
    """Attach the latest quote on or before each posting's date (inner join).

    Postings with a NULL date or currency, an unquoted currency or no earlier
    quote drop. Currency codes compare exactly. With ``ties="max"`` (the
    default) a day quoted several times gives its largest rate and the join
    never adds rows. ``ties="all"`` instead joins every quote row of the
    chosen day, one output row per quote row, as a plain rank-one filter over
    the quotes would.
    """
    if ties not in ("max", "all"):
        raise ValueError("ties must be 'max' or 'all'")
    horizon, size = rate_summary(rates)
    cols = [c for c in POSTING_COLUMNS if c in postings.columns] + [
        c for c in postings.columns if c not in POSTING_COLUMNS
    ]
    if horizon is None:
        return postings.select(*cols, F.lit(None).cast("decimal(15,2)").alias("Rate"),
                               F.lit(None).cast("date").alias("RateDate")).limit(0)
    lo, hi = None, horizon
    if size > CALENDAR_BROADCAST_ROWS and not postings.isStreaming:
        # A long quote history: keep only the days postings can look up.
        bounds = postings.agg(F.min("DateOp"), F.max("DateOp")).first()
        if bounds[0] is None:
            lo, hi = horizon, horizon
        else:
            hi = min(horizon, bounds[1])
            lo = min(bounds[0], hi)
        size = clamped_calendar_rows(rates, lo, hi)
    lookup_day = F.when(F.col("p.DateOp") > F.lit(hi), F.lit(hi)).otherwise(F.col("p.DateOp"))
    if size <= CALENDAR_BROADCAST_ROWS:
        calendar = F.broadcast(rate_calendar(rates, horizon, lo, hi))
        joined = postings.alias("p").join(
            calendar.alias("c"),
            (F.col("p.Currency") == F.col("c.Currency")) & (lookup_day == F.col("c.rate_day")),
            "inner",
        )
        picked = joined.select(*[F.col(f"p.{c}") for c in cols], F.col("c.Rate"), F.col("c.RateDate"))
    else:
        picked = _join_ranges(postings, quote_ranges(rates, horizon, lo, hi), lookup_day, cols)
    if ties == "max":
        return picked
    quote_rows = broadcast_if_small(
        rates.filter(F.col("Currency").isNotNull() & F.col("RateDate").isNotNull()).select(
            F.col("Currency").alias("q_cur"), F.col("RateDate").alias("q_date"), F.col("Rate").alias("q_rate")
        ),
        CALENDAR_BROADCAST_ROWS,
    )
    every = picked.join(
        quote_rows, (F.col("Currency") == F.col("q_cur")) & (F.col("RateDate") == F.col("q_date")), "inner"
    )
    return every.select(*cols, F.col("q_rate").alias("Rate"), "RateDate")


def latest_quote_per_currency(rates: DataFrame) -> DataFrame:
    """Per currency: its latest quote date and the largest non-NULL rate on that date."""
    quoted = rates.filter(F.col("Currency").isNotNull())
    latest = quoted.groupBy("Currency").agg(F.max("RateDate").alias("latest"))
    return (
        quoted.join(latest, "Currency")
        .filter(F.col("RateDate").eqNullSafe(F.col("latest")))
        .groupBy("Currency")
        .agg(F.max("Rate").alias("Rate"), F.max("latest").alias("RateDate"))
    )


def latest_rate_join(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach each posting's currency's newest quote, even one dated after the posting."""
    latest = broadcast_if_small(latest_quote_per_currency(rates), CURRENCY_BROADCAST_ROWS)
    cols = [c for c in POSTING_COLUMNS if c in postings.columns]
    return postings.alias("p").join(
        latest.alias("q"), F.col("p.Currency") == F.col("q.Currency"), "inner"
    ).select(*[F.col(f"p.{c}") for c in cols], F.col("q.Rate"), F.col("q.RateDate"))


def latest_quotes(rates: DataFrame) -> DataFrame:
    """Every rates row dated on its currency's latest date, ties and repeats kept."""
    latest = rates.groupBy("Currency").agg(F.max("RateDate").alias("latest"))
    return (
        rates.alias("r")
        .join(latest.alias("l"), F.col("r.Currency").eqNullSafe(F.col("l.Currency")))
        .filter(F.col("r.RateDate") == F.col("l.latest"))
        .select("r.Currency", "r.Rate", "r.RateDate")
    )


def currency_first_quotes(rates: DataFrame) -> DataFrame:
    """Every quoted currency (exact code) with its earliest non-NULL quote date."""
    return (
        rates.filter(F.col("Currency").isNotNull())
        .groupBy("Currency")
        .agg(F.min("RateDate").alias("first_quote"))
    )


def rate_ties(rates: DataFrame) -> DataFrame:
    """Currency days quoted with two or more different non-NULL rates."""
    return (
        rates.filter(
            F.col("Currency").isNotNull() & F.col("RateDate").isNotNull() & F.col("Rate").isNotNull()
        )
        .groupBy("Currency", "RateDate")
        .agg(
            F.countDistinct("Rate").alias("rates"),
            F.min("Rate").alias("min_rate"),
            F.max("Rate").alias("max_rate"),
        )
        .filter(F.col("rates") >= 2)
    )
