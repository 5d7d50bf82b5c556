"""The landing folder: file classification and parsing of long and wide files.

Files arrive as ``landing_files`` (one row per file) with their raw lines in
``file_lines`` (``file_name, line_no, line``; line 1 is the header). Every
file is parsed with its own header: a header row per file is joined to that
file's data lines, never applied by position across files.

- Long format (name starts with ``cu.data``): tab-separated
  ``series_id, year, period, value, ...``, padded with spaces, sometimes with
  a trailing carriage return. Fields are found by header name.
- Wide format (name contains ``IMF`` and ends ``.csv``): comma-separated with
  double-quote quoting and an optional byte-order mark; ``SERIES_CODE``, a
  note and one column per year, quarter and month.
- Anything else is unsupported. All name tests are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.text import strip_space

LONG_PREFIX = "cu.data"
WIDE_MARK = "IMF"
WIDE_SUFFIX = ".csv"
BOM = "\ufeff"
LONG_FIELDS = ("series_id", "year", "period", "value")
SERIES_CODE = "SERIES_CODE"

# One CSV field after a comma: a double-quoted run (a doubled quote inside
# stands for one quote) or a run of non-commas. Possessive, so a long cell
# takes no stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def is_long_name(name: Column) -> Column:
    return name.startswith(LONG_PREFIX)


def is_wide_name(name: Column) -> Column:
    return ~name.startswith(LONG_PREFIX) & name.contains(WIDE_MARK) & name.endswith(WIDE_SUFFIX)


def source_of(name: Column) -> Column:
    """``bls`` for a long-format name, ``imf`` for a wide-format name, else null."""
    return F.when(is_long_name(name), F.lit("bls")).when(is_wide_name(name), F.lit("imf"))


def detect_sources(landing: DataFrame) -> DataFrame:
    """Each landed file with its detected source and whether it is supported."""
    src = source_of(F.col("file_name"))
    return landing.select("file_name", src.alias("source"), src.isNotNull().alias("supported"))


def long_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_long_name(F.col("file_name")))


def wide_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_wide_name(F.col("file_name")))


def long_file_scan(lines: DataFrame) -> DataFrame:
    """Long-format files in read order (file name, code-point order) with data line counts."""
    per_file = long_lines(lines).groupBy("file_name").agg(
        F.count_if(F.col("line_no") != 1).alias("data_lines")
    )
    # The ranking window sorts only the file list (one row per file), the
    # same listing any file read already keeps on the driver.
    read_order = F.row_number().over(Window.orderBy(F.col("file_name").cast("binary")))
    return per_file.select("file_name", read_order.cast("int").alias("read_order"), "data_lines")


def _header_join(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each file's parsed header (one row per file) to its data lines."""
    return data.join(headers, "file_name")


def split_long(line: Column) -> Column:
    """Tab-separated cells, each stripped of white space (carriage returns included)."""
    return F.transform(F.split(line, "\t"), lambda c: strip_space(c))


def parse_long(lines: DataFrame) -> DataFrame:
    """Long-format data lines as trimmed text fields found by header name.

    One row per data line, none filtered. A name the header lacks gives null,
    as does a cell missing from a short line.
    """
    files = long_lines(lines)
    headers = files.where(F.col("line_no") == 1).select(
        "file_name",
        *[
            F.array_position(split_long(F.col("line")), F.lit(name)).cast("int").alias(f"_pos_{name}")
            for name in LONG_FIELDS
        ],
    )
    data = files.where(F.col("line_no") != 1).select("file_name", "line_no", split_long(F.col("line")).alias("_cells"))
    joined = _header_join(data, headers)
    fields = [
        F.try_element_at(F.col("_cells"), F.when(F.col(f"_pos_{n}") > 0, F.col(f"_pos_{n}"))).alias(n)
        for n in LONG_FIELDS
    ]
    return joined.select("file_name", "line_no", *fields)


def split_csv(line: Column) -> Column:
    """Comma-separated cells of one line; quotes around a cell removed, doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))

    def unquote(c: Column) -> Column:
        quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
        inner = F.regexp_replace(F.regexp_replace(c, r'^"|"$', ""), '""', '"')
        return F.when(quoted, inner).otherwise(c)

    return F.transform(raw, unquote)


def _without_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BOM}", "")


def wide_headers(lines: DataFrame) -> DataFrame:
    """One row per wide file: its header names (byte-order mark removed)."""
    return wide_lines(lines).where(F.col("line_no") == 1).select(
        "file_name", split_csv(_without_bom(F.col("line"))).alias("header")
    )


def wide_rows(lines: DataFrame) -> DataFrame:
    """Wide data lines with their cells and their own file's header."""
    # A line holds hundreds of cells, and wide files tend to lie side by side in one part of the
    # table: dealt out line by line, their cells don't all fall to one task.
    dealt = wide_lines(lines).where(F.col("line_no") != 1).repartition("file_name", "line_no")
    data = dealt.select("file_name", "line_no", split_csv(F.col("line")).alias("cells"))
    return _header_join(data, wide_headers(lines))


def imf_wide_scan(lines: DataFrame) -> DataFrame:
    """One row per wide data line and header position, with the raw cell text."""
    rows = wide_rows(lines).select(
        "file_name", "line_no", "cells", F.posexplode("header").alias("_i", "column_name")
    )
    return rows.select(
        "file_name",
        "line_no",
        (F.col("_i") + 1).cast("int").alias("col_pos"),
        "column_name",
        F.try_element_at(F.col("cells"), F.col("_i") + 1).alias("cell"),
    )


def is_month_column(name: Column) -> Column:
    return F.substring(name, 5, 2) == "-M"


def month_columns_of(header: Column) -> Column:
    """Month columns of a header array: ``array<struct<col_pos, column_name, year, month>>``."""
    indexed = F.transform(header, lambda name, i: F.struct((i + 1).cast("int").alias("col_pos"), name.alias("column_name")))
    months = F.filter(indexed, lambda s: is_month_column(s["column_name"]))
    return F.transform(
        months,
        lambda s: F.struct(
            s["col_pos"].alias("col_pos"),
            s["column_name"].alias("column_name"),
            F.substring(s["column_name"], 1, 4).try_cast("int").alias("year"),
            F.substring(s["column_name"], 7, 1 << 20).try_cast("int").alias("month"),
        ),
    )


def imf_month_columns(lines: DataFrame) -> DataFrame:
    """Each wide file's monthly columns with the year and month they stand for."""
    cols = wide_headers(lines).select("file_name", F.explode(month_columns_of(F.col("header"))).alias("c"))
    return cols.select("file_name", "c.col_pos", "c.column_name", "c.year", "c.month")
