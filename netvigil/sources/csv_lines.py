"""CSV files stored as lines: per-file headers, records aligned by column name.

Each file's first line is its header.  Files differ in column order, spelling
and padding, so data lines are parsed with Spark's CSV parser and bound to
their own file's header names; nothing relies on position across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.sqltext import sql_str
from netvigil.functions.text import WS_CHARS, normalize_name

# A null marker no CSV field holds, so empty fields read as '' rather than null.
_NO_NULL = "\u0000\u0001null\u0001\u0000"
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "nullValue": _NO_NULL, "emptyValue": ""}


def _width(lines: DataFrame) -> int:
    """Widest header (by comma count) over all files: a small aggregate over line 1 rows."""
    row = lines.where(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",", -1))).alias("w")).collect()[0]
    return max(int(row["w"] or 1), 1)


def _schema(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))


def _with_fields(lines: DataFrame, width: int) -> DataFrame:
    """The first ``width`` CSV fields of each line: '' for an empty field, null past the line's end.

    The parse is a projection of its own, so that a line is parsed once and not for each field.
    """
    # the CSV reader returns null for an empty field; fields that exist on the
    # line (commas outside quoted sections, plus one) are empty text instead
    present = F.size(F.split(F.regexp_replace("line", '"[^"]*"', ""), ",", -1))
    parsed = lines.select(
        "file_name", "line_no", F.from_csv("line", _schema(width), CSV_OPTIONS).alias("csv"), present.alias("present")
    )
    fields = F.transform(
        F.array(*[F.col("csv")[f"c{i}"] for i in range(width)]),
        lambda x, i: F.when(x.isNull() & (F.col("present") > i), F.lit("")).otherwise(x),
    )
    return parsed.select("file_name", "line_no", fields.alias("fields"))


def file_headers(lines: DataFrame, width: int, keep: str = "first") -> DataFrame:
    """One row per file: its normalized header ``names`` (unique) and their 0-based ``idx``.

    ``keep`` chooses which copy of a repeated name is bound: ``'first'`` or ``'last'``.
    """
    heads = _with_fields(lines.where(F.col("line_no") == 1), width).select(
        "file_name", F.transform("fields", lambda x: normalize_name(x)).alias("raw_names")
    )
    if keep == "first":
        pick = F.filter(
            F.sequence(F.lit(0), F.size("raw_names") - 1),
            lambda i: F.col("raw_names")[i].isNotNull()
            & (F.array_position(F.col("raw_names"), F.col("raw_names")[i]) == i + 1),
        )
    else:
        pick = F.filter(
            F.sequence(F.lit(0), F.size("raw_names") - 1),
            lambda i: F.col("raw_names")[i].isNotNull()
            & (F.size("raw_names") - F.array_position(F.reverse(F.col("raw_names")), F.col("raw_names")[i]) == i),
        )
    heads = heads.withColumn("idx", F.when(F.size("raw_names") > 0, pick).otherwise(F.array().cast("array<int>")))
    return heads.select("file_name", F.transform("idx", lambda i: F.col("raw_names")[i]).alias("names"), "idx")


def data_lines(lines: DataFrame, width: int) -> DataFrame:
    """Non-blank lines after the header, with their CSV ``fields`` (short rows padded with null)."""
    blank = F.length(F.btrim(F.col("line"), F.lit(WS_CHARS))) == 0
    return _with_fields(lines.where((F.col("line_no") > 1) & ~blank), width)


def csv_records(lines: DataFrame, keep: str = "first", width: int | None = None) -> DataFrame:
    """One row per non-blank data line: ``file_name, line_no, record`` (header name -> field)."""
    w = width or _width(lines)
    heads = file_headers(lines, w, keep)
    data = data_lines(lines, w)
    joined = data.join(heads, "file_name")
    record = F.map_from_arrays(F.col("names"), F.transform("idx", lambda i: F.col("fields")[i]))
    return joined.select("file_name", "line_no", record.alias("record"))


def header_position_sql(names: str, candidates: tuple[str, ...]) -> str:
    """SQL for the 1-based header position of the first candidate found
    (exact name first, then any case), or null."""
    parts = []
    for c in candidates:
        parts.append(f"nullif(array_position({names}, {sql_str(c)}), 0)")
        parts.append(f"nullif(array_position(transform({names}, x -> lower(x)), {sql_str(c.lower())}), 0)")
    return "coalesce(" + ", ".join(parts) + ")"
