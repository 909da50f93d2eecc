"""Loading daily-bar CSV files delivered as one row per physical line.

Input rows are ``line_id, file_id, file_name, line_no, line``; line 1 of each
file is its header.  The rules:

* a trailing carriage return belongs to the line end; lines that are empty
  after trimming are skipped;
* header names are trimmed of white space and a byte-order mark and bind
  columns by name, so files may order columns differently or lack turnover;
* fields follow CSV quoting (a quoted field may hold commas);
* dates are day-month-year with an English month abbreviation in any case
  and a one- or two-digit day;
* numbers drop digit-group commas and must then be plain decimals, anything
  else (``-``, ``NaN``, ``12d``, empty) is missing;
* a file holding any non-empty date that does not parse is rejected whole;
* a data row with a missing cell, or the wrong number of cells, is dropped;
  a missing turnover column is not a missing cell;
* one row per (symbol, date) survives: lowest file_id, then lowest line_no.

The symbol is the file name up to its last underscore.  Every data line
ends in exactly one of the clean table or the quarantine.

No step gathers all lines of one file, symbol or date in one task, so a
huge file or a date delivered in many copies does not stall the load:

* the header is a one-row-per-file lookup taken from line 1 and joined
  back by file (AQE splits a skewed file's partition in that join);
* a file's rejection is a partial aggregate per file, joined back the same
  way;
* the winner of each (symbol, date) is a ``min_by`` partial aggregate over
  the candidates, joined back on the unique ``line_id``.

Only the final numbering windows over one symbol's kept rows, which hold
at most one row per date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header names the loader binds, and the columns they become.
HEADER_NAMES = {
    "Date": "trade_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Shares Traded": "volume",
    "Turnover (₹ Cr)": "turnover",
}
REQUIRED = ("open", "high", "low", "close", "volume")
CLEAN_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "turnover", "file_id", "rn")

# Commas outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DATE_SHAPE = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip(c: Column) -> Column:
    """Trim white space and byte-order marks from both ends."""
    return F.regexp_replace(c, r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$", "")


def _unquote(c: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(c, r'^\s*"(.*)"\s*$', 1), '""', '"')
    return F.when(c.rlike(r'^\s*".*"\s*$'), inner).otherwise(c)


def parse_date(text: Column) -> Column:
    """Day-month-year text to a date; NULL when it does not parse."""
    t = _strip(text)
    day, mon, year = (F.regexp_extract(t, _DATE_SHAPE, i) for i in (1, 2, 3))
    normal = F.concat_ws("-", day, F.initcap(F.lower(mon)), year)
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(normal, "d-MMM-yyyy"))


def parse_number(text: Column) -> Column:
    """A plain decimal after dropping digit-group commas, else NULL."""
    t = _strip(F.regexp_replace(text, ",", ""))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def parse_count(text: Column) -> Column:
    """A whole number; NULL for a fraction or a number beyond 64 bits."""
    number = F.regexp_replace(_strip(F.regexp_replace(text, ",", "")), r"\.0*$", "")
    return F.when(number.rlike(r"^[+-]?[0-9]+$"), number.try_cast("bigint"))


def read_folder(spark: SparkSession, folder: str, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The lines of every file below ``folder``, as ``classify_lines`` takes them.

    ``file_id=<n>/file_name=<name>`` folders, if there are any, give a file's id and name.
    Otherwise the name is the file's own, and ids follow the order of the paths.  All
    files are read in one scan, whatever their column order.  A large file may be read in
    several blocks; ``stage`` writes the raw lines once under a name, and the line numbers
    then follow from the number of lines in the blocks before.
    """
    found = spark.read.option("lineSep", "\n").text(folder)
    named = {"file_id", "file_name"} <= set(found.columns)
    own_name = F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -1))
    lines = stage(found.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
        (F.col("file_id").cast("bigint") if named else F.lit(None).cast("bigint")).alias("file_id"),
        (F.col("file_name").cast("string") if named else own_name).alias("file_name"),
    ), "lines")
    blocks = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("line_id").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    if not named:
        paths = lines.select("_path").distinct().orderBy("_path")
        files = stage(paths.withColumn("file_id", F.monotonically_increasing_id()), "files")
        lines = lines.drop("file_id").join(files, "_path")
    number = F.col("_before") + F.col("line_id") - F.col("_first") + 1
    return lines.join(blocks, ["_path", "_block"]).select("line_id", "file_id", "file_name", number.alias("line_no"), "line")


def classify_lines(lines: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every non-empty line with its parsed values and its fate.

    The parsed lines feed three steps (file rejection, the per-date winner
    and the final assembly).  ``stage``, when given, materialises them once,
    for example by writing them to the shared folder and reading them back,
    so the lines are scanned and parsed a single time.

    Returns ``line_id, file_id, line_no, symbol, is_header, file_rejected,
    complete, trade_date, open, high, low, close, volume, turnover, reason``
    where reason is NULL for a kept row and 'bad_file', 'missing_cell' or
    'duplicate' otherwise (NULL on header lines, which are neither).
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    base = lines.select(
        "line_id",
        "file_id",
        "line_no",
        F.regexp_extract("file_name", r"^(.*)_[^_]*$", 1).alias("symbol"),
        text.alias("_text"),
    ).where((F.col("line_no") == 1) | (_strip(F.col("_text")) != ""))
    file_keys = ["symbol", "file_id"]
    header = F.transform(F.split(_strip(F.col("_text")), _FIELD_SPLIT), lambda c: _strip(_unquote(c)))
    headers = (
        base.where(F.col("line_no") == 1)
        .groupBy(*file_keys)
        .agg(F.min_by(header, F.col("line_id")).alias("_header"))
    )
    base = base.join(headers, file_keys, "left").withColumn("is_header", F.col("line_no") == 1)
    cells = F.transform(F.split(F.col("_text"), _FIELD_SPLIT), lambda c: _unquote(c))
    base = base.withColumn("_cells", F.when(~F.col("is_header"), cells))

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("_cells"), pos.cast("int")))

    has_turnover = F.array_contains(F.col("_header"), F.lit("Turnover (₹ Cr)"))
    date_text = cell("Date")
    parsed = base.select(
        "line_id",
        "file_id",
        "line_no",
        "symbol",
        "is_header",
        (F.size("_cells") == F.size("_header")).alias("_count_ok"),
        has_turnover.alias("_has_turnover"),
        date_text.alias("_date_text"),
        parse_date(date_text).alias("trade_date"),
        *[parse_number(cell(h)).alias(c) for h, c in HEADER_NAMES.items() if c not in ("trade_date", "volume", "turnover")],
        parse_count(cell("Shares Traded")).alias("volume"),
        parse_number(cell("Turnover (₹ Cr)")).alias("turnover"),
    )
    malformed = (
        ~F.col("is_header")
        & F.coalesce(_strip(F.col("_date_text")) != "", F.lit(False))
        & F.col("trade_date").isNull()
    )
    complete = ~F.col("is_header") & F.col("_count_ok") & F.col("trade_date").isNotNull()
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    complete = complete & (~F.col("_has_turnover") | F.col("turnover").isNotNull())
    parsed = parsed.withColumns({"_malformed": malformed, "complete": F.coalesce(complete, F.lit(False))})
    if stage is not None:
        parsed = stage(parsed)
    rejected = parsed.groupBy(*file_keys).agg(F.bool_or(F.coalesce(F.col("_malformed"), F.lit(False))).alias("file_rejected"))
    parsed = parsed.join(rejected, file_keys, "left")
    candidate = ~F.col("file_rejected") & F.col("complete")
    winners = (
        parsed.where(candidate)
        .groupBy("symbol", "trade_date")
        .agg(F.min_by(F.col("line_id"), F.struct("file_id", "line_no", "line_id")).alias("line_id"))
        .select("line_id", F.lit(True).alias("_winner"))
    )
    parsed = parsed.join(winners, "line_id", "left")
    reason = (
        F.when(F.col("is_header"), F.lit(None))
        .when(F.col("file_rejected"), F.lit("bad_file"))
        .when(~F.col("complete"), F.lit("missing_cell"))
        .when(F.col("_winner").isNull(), F.lit("duplicate"))
    )
    return parsed.withColumn("reason", reason).select(
        "line_id", "file_id", "line_no", "symbol", "is_header", "trade_date", "open", "high", "low", "close",
        "volume", "turnover", "file_rejected", "complete", "reason",
    )


def clean_table(classified: DataFrame) -> DataFrame:
    """Kept rows numbered per symbol by date (``rn`` from 0)."""
    kept = classified.where(~F.col("is_header") & F.col("reason").isNull())
    rn = (F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")) - 1).cast("bigint")
    return kept.withColumn("rn", rn).select(*CLEAN_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_id", F.col("line_no").cast("int"), "reason"
    )


def load_profile(classified: DataFrame) -> DataFrame:
    """Per (symbol, file): complete rows before deduplication, rejection, and
    the symbol's row count and date range after it."""
    files = classified.groupBy("symbol", "file_id").agg(
        F.max(F.col("file_rejected").cast("int")).alias("_rej"),
        F.count_if(~F.col("is_header") & F.col("complete")).alias("_complete"),
    )
    kept = classified.where(~F.col("is_header") & F.col("reason").isNull())
    symbols = kept.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("symbol_rows"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    rejected = F.coalesce(F.col("_rej") == 1, F.lit(False))
    return files.join(symbols, "symbol", "left").select(
        "symbol",
        "file_id",
        F.when(rejected, F.lit(None)).otherwise(F.col("_complete")).cast("bigint").alias("file_rows"),
        rejected.alias("rejected"),
        F.coalesce(F.col("symbol_rows"), F.lit(0)).cast("bigint").alias("symbol_rows"),
        "first_date",
        "last_date",
    )
