"""Parsing raw delimited feed lines into typed rows.

Feeds arrive as a table of physical lines (file name, line number, text).
Parsing is expressed with Spark column functions, so it runs distributed and
inside generated code:

* line 1 of each file is the header and is skipped whatever its names; a
  trailing carriage return and a leading byte-order mark are removed; lines
  left empty are skipped;
* fields split at the separator except inside double quotes, and a quoted
  field loses its quotes, a doubled quote inside standing for one quote; a
  stray quote hides only the separators after it;
* fields bind to the schema by position; missing trailing fields are NULL
  and extra fields are ignored;
* an empty field, or one that does not parse strictly as its type, is NULL,
  and the row's other fields survive. Numbers use a dot decimal point, dates
  follow the declared pattern with fixed-width digits and must be real
  calendar dates.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
UNSIGNED_DIGITS = r"^[0-9]+$"

# Date pattern letters and the fixed-width digits each must be written with.
DATE_PATTERN_DIGITS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def field_after_separator(sep: str) -> str:
    """Regex matching ``sep`` and the field after it, read from left to right.

    A quote opens a quoted stretch that hides separators up to the next quote,
    or to the end of the line if there is none.
    """
    return re.escape(sep) + rf'((?:(?:(?!{re.escape(sep)})[^"])++|"[^"]*+(?:"|$))*+)'


def date_text_regex(date_format: str) -> str:
    """Regex a field must match before it is parsed as a date with ``date_format``."""
    out = []
    i = 0
    while i < len(date_format):
        for token, digits in DATE_PATTERN_DIGITS.items():
            if date_format.startswith(token, i):
                out.append(digits)
                i += len(token)
                break
        else:
            out.append(re.escape(date_format[i]))
            i += 1
    return "^" + "".join(out) + "$"


def clean_line(line: Column) -> Column:
    """Line text without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.rlike('(?s)^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: Column, sep: str) -> Column:
    """Array of unquoted field texts of a cleaned line."""
    found = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(field_after_separator(sep)), F.lit(1))
    return F.transform(found, unquote)


def typed_field(raw: Column, data_type: DataType, date_format: str) -> Column:
    """Strictly parse one field text; NULL when empty or unparsable."""
    present = raw.isNotNull() & (raw != "")
    if isinstance(data_type, (LongType, IntegerType, ShortType, ByteType)):
        value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(data_type))
    elif isinstance(data_type, DecimalType):
        pattern = UNSIGNED_DIGITS if data_type.scale == 0 else DECIMAL_TEXT
        value = F.when(raw.rlike(pattern), raw.try_cast(data_type))
    elif isinstance(data_type, DateType):
        value = F.when(raw.rlike(date_text_regex(date_format)), F.try_to_date(raw, date_format))
    elif isinstance(data_type, StringType):
        value = raw
    else:
        value = raw.try_cast(data_type)
    return F.when(present, value)


def unparsable(raw: Column, data_type: DataType, date_format: str) -> Column:
    """True for a non-empty field that does not parse as ``data_type``."""
    return raw.isNotNull() & (raw != "") & typed_field(raw, data_type, date_format).isNull()


def data_lines(feed_lines: DataFrame, prefix: str) -> DataFrame:
    """Non-header, non-blank lines of the files whose name starts with ``prefix``."""
    return (
        feed_lines.filter(F.col("feed_file").startswith(prefix) & (F.col("line_no") != 1))
        .select("feed_file", "line_no", clean_line(F.col("line")).alias("text"))
        .filter(F.col("text") != "")
    )


def _typed_fields(fields: Column, schema: StructType, date_format: str) -> list[Column]:
    return [typed_field(F.try_element_at(fields, F.lit(i + 1)), f.dataType, date_format).alias(f.name) for i, f in enumerate(schema.fields)]


def _first_fault(fields: Column, schema: StructType, date_format: str) -> Column:
    """Why a split line breaks its schema, NULL when it doesn't."""
    bad_values = [unparsable(F.try_element_at(fields, F.lit(i + 1)), f.dataType, date_format) for i, f in enumerate(schema.fields)]
    return (
        F.when(F.size(fields) != len(schema.fields), "field_count")
        .when(fields[0] == "", "missing_key")
        .when(reduce(lambda a, b: a | b, bad_values), "bad_value")
    )


def parse_lines(
    feed_lines: DataFrame, prefix: str, schema: StructType, date_format: str, sep: str = ";"
) -> DataFrame:
    """Typed rows of the files with ``prefix``: feed_file, line_no, then the schema's columns."""
    fields = data_lines(feed_lines, prefix).select(
        "feed_file", "line_no", split_fields(F.col("text"), sep).alias("fields")
    )
    return fields.select("feed_file", "line_no", *_typed_fields(F.col("fields"), schema, date_format))


def line_faults(
    feed_lines: DataFrame, prefix: str, schema: StructType, date_format: str, sep: str = ";"
) -> DataFrame:
    """Each data line with the first fault found, NULL when the line is clean."""
    fields = data_lines(feed_lines, prefix).select(
        "feed_file", "line_no", split_fields(F.col("text"), sep).alias("fields")
    )
    return fields.select("feed_file", "line_no", _first_fault(F.col("fields"), schema, date_format).alias("reason"))


def parse_feeds(feed_lines: DataFrame, feeds: dict[str, tuple[str, StructType, str, str]]) -> DataFrame:
    """Data lines of several feeds at once: ``feed_file, line_no, reason``, a struct per feed and the feed's name.

    ``feeds`` gives each feed's file prefix, schema, date pattern and
    separator. A line fills the struct of its own feed only; ``reason`` is its first fault, if any.
    """
    names = F.coalesce(*[F.when(F.col("feed_file").startswith(prefix), F.lit(name)) for name, (prefix, *_) in feeds.items()])
    lines = data_lines(feed_lines, "").withColumn("feed", names).filter("feed IS NOT NULL")

    def of_feed(value) -> Column:
        return F.coalesce(*[F.when(F.col("feed") == name, value(spec)) for name, spec in feeds.items()])

    split = lines.select("feed_file", "line_no", "feed", of_feed(lambda spec: split_fields(F.col("text"), spec[3])).alias("fields"))
    rows = [
        F.when(F.col("feed") == name, F.struct(*_typed_fields(F.col("fields"), schema, date_format))).alias(name)
        for name, (_, schema, date_format, _) in feeds.items()
    ]
    reason = of_feed(lambda spec: _first_fault(F.col("fields"), spec[1], spec[2]))
    return split.select("feed_file", "line_no", reason.alias("reason"), *rows, "feed")


def read_delimited_files(
    spark, paths, schema: StructType, date_format: str, sep: str = ";", header: bool = True
) -> DataFrame:
    """Typed rows of delimited files on storage, bound to ``schema`` by position.

    Spark's CSV reader splits the files in parallel and handles quoting,
    carriage returns and blank lines; every field is read as text and then
    typed with the same strict rules as feed lines, so a bad field becomes
    NULL without touching the rest of its row. The source file is kept in
    ``feed_file``.
    """
    text_schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(schema.fields))])
    raw = (
        spark.read.schema(text_schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    typed = [
        typed_field(F.col(f"_c{i}"), f.dataType, date_format).alias(f.name) for i, f in enumerate(schema.fields)
    ]
    return raw.select(F.col("_metadata.file_path").alias("feed_file"), *typed)
