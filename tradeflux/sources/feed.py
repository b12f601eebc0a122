"""Reading delivered ``;``-delimited trade files into typed transactions.

Input is one row per delivered text line: ``file_name, line_no, line``. The
lines of one ``file_name`` in ``line_no`` order form one file; line 1 is its
header. Files differ in column order and may carry extra columns, so each
value is found by its header name, per file.

The plan is two scans of the lines and one join. Line 1 of every file becomes a
small header row (field positions of the needed columns); every other
non-empty line is split into fields and joined to its file's header row on
``file_name``. The header side has one row per file; it is built once into a
checkpoint, measured (rows and file-name bytes) and broadcast only when that
size fits the broadcast threshold, so the lines are not shuffled at all.
Beyond the threshold the join is a sort-merge join, and adaptive execution
splits the partition of a file that holds a large share of all lines. When whole files arrive one per row (archive members), the
header travels in the same row and no join is needed (``member_lines_checked``).
Splitting, validation and typing are built-in column expressions; no Python
runs per line.

A data line is **valid** when it has exactly as many fields as its header, the
reporter, flow and chapter fields are non-empty, the year is digits with an
optional sign, and the amount is a plain decimal with at most two fraction
digits (spaces around year and amount are ignored). Validation happens once,
here, so every report built on the result sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflux.functions.delimited import split_fields, strip_bom, strip_line_end
from tradeflux.operators.joins import join_with_small
from tradeflux.schema import AMOUNT_TYPE, EXPECTED_FEED_COLUMNS, PARSED_COLUMNS
from tradeflux.session import checkpoint_root

# Source column for each output value.
SOURCE_COLUMNS = {
    "country": "country_or_area",
    "year": "year",
    "category": "category",
    "flow": "flow",
    "amount": "trade_usd",
}

# \z, since $ also matches before a final carriage return.
YEAR_PATTERN = r"^[+-]?[0-9]+\z"
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _cleaned(lines: DataFrame) -> DataFrame:
    text = strip_line_end(F.col("line"))
    text = F.when(F.col("line_no") == 1, strip_bom(text)).otherwise(text)
    return lines.select("file_name", "line_no", "line", text.alias("text"))


def header_positions() -> list[Column]:
    """``n_header, pos_<value>`` columns computed from a ``header`` array column.

    ``pos_<value>`` is the 1-based position of the value's source column in
    the header, 0 when the header lacks it.
    """
    header = F.col("header")
    positions = [
        F.array_position(header, source).cast("int").alias(f"pos_{name}")
        for name, source in SOURCE_COLUMNS.items()
    ]
    return [F.size(header).alias("n_header"), *positions]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: its field names and the needed positions."""
    heads = _cleaned(lines).where(F.col("line_no") == 1)
    split = heads.select("file_name", split_fields(F.col("text")).alias("header"))
    return split.select("file_name", "header", *header_positions())


def _field(position: str) -> Column:
    # ``get`` is 0-based and yields null outside the array, so a header without
    # the column (position 0) and a line too short both give null.
    return F.get(F.col("fields"), F.col(position) - 1)


def check_lines(data: DataFrame) -> DataFrame:
    """Validate non-empty data lines that carry their fields and their file's header positions.

    ``data`` has ``file_name, line_no, line``, ``fields`` (the split line),
    ``n_header`` (null when the file has no header) and the ``pos_<value>``
    columns of ``header_positions``. Returns the raw line, the typed values (null
    where missing or unparseable) and ``reason``, null for a valid line.

    ``fields`` must come from below a join or a generator: the filters later
    put on ``reason`` then cannot be pushed beneath the split and repeat it.
    """
    raw = {name: _field(f"pos_{name}") for name in SOURCE_COLUMNS}
    year_text = F.trim(raw["year"])
    amount_text = F.trim(raw["amount"])
    year = F.when(year_text.rlike(YEAR_PATTERN), year_text.try_cast("int"))
    amount = F.when(amount_text.rlike(AMOUNT_PATTERN), amount_text.try_cast(AMOUNT_TYPE))

    def non_empty(name: str) -> Column:
        return F.when(F.length(raw[name]) > 0, raw[name])

    missing_source = [
        F.when(F.col(f"pos_{name}") == 0, F.lit(f"header lacks {source}"))
        for name, source in SOURCE_COLUMNS.items()
    ]
    n_fields = F.size("fields")
    reason = F.coalesce(
        F.when(F.col("n_header").isNull(), F.lit("file has no header line")),
        *missing_source,
        F.when(
            n_fields != F.col("n_header"),
            F.format_string("has %d fields, header has %d", n_fields, F.col("n_header")),
        ),
        F.when(non_empty("country").isNull(), F.lit("empty country_or_area")),
        F.when(non_empty("flow").isNull(), F.lit("empty flow")),
        F.when(non_empty("category").isNull(), F.lit("empty category")),
        F.when(year.isNull(), F.lit("unparseable year")),
        F.when(amount.isNull(), F.lit("unparseable trade_usd")),
    )
    return data.select(
        "file_name",
        "line_no",
        "line",
        non_empty("country").alias("country"),
        year.alias("year"),
        non_empty("category").alias("category"),
        non_empty("flow").alias("flow"),
        amount.alias("amount"),
        reason.alias("reason"),
    )


def checked_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-empty data line of ``lines`` with its typed values and verdict.

    ``headers`` is ``file_headers(lines)`` when the caller has it already.
    """
    data = (
        _cleaned(lines)
        .where((F.col("line_no") > 1) & (F.col("text") != ""))
        .select("file_name", "line_no", "line", split_fields(F.col("text")).alias("fields"))
    )
    positions = (headers if headers is not None else file_headers(lines)).drop("header")
    return check_lines(join_with_small(data, positions, "file_name", "left"))


def member_lines_checked(members: DataFrame, status_line: Column | None = None) -> DataFrame:
    """Validate whole files given one per row as ``file_name, text`` (the file's full text).

    The header is line 1 of the same row, so no join is needed: each file is
    split into lines where it lies, its header parsed once and carried along.

    ``status_line``, when given and not null for a row, replaces that row's
    lines by one line numbered 0 holding its value (never valid). It lets
    rows that are not files, such as the status of an unreadable archive,
    travel through the same plan as the files.
    """
    parts = F.split(F.col("text"), "\n", -1)
    header_text = strip_bom(strip_line_end(F.get(parts, 0)))
    numbered = F.transform(
        parts,
        lambda line, i: F.struct(
            (i + 1).cast("long").alias("line_no"),
            line.alias("line"),
            strip_line_end(line).alias("text"),
        ),
    )
    data_lines = F.filter(numbered, lambda r: (r["line_no"] > 1) & (r["text"] != ""))
    split = F.transform(
        data_lines,
        lambda r: F.struct(r["line_no"].alias("line_no"), r["line"].alias("line"), split_fields(r["text"]).alias("fields")),
    )
    if status_line is not None:
        status = F.array(
            F.struct(F.lit(0).cast("long").alias("line_no"), status_line.alias("line"),
                     F.array().cast("array<string>").alias("fields"))
        )
        split = F.when(status_line.isNotNull(), status).otherwise(split)
    with_header = members.select("file_name", split.alias("lines"), split_fields(header_text).alias("header"))
    positioned = with_header.select("file_name", "lines", *header_positions())
    positions = [f"pos_{name}" for name in SOURCE_COLUMNS]
    # ``inline_outer`` and a filter above it, rather than ``inline``: for an
    # inner generator the optimizer infers ``size(lines) > 0`` and pushes it
    # below the projection, which would split and parse every file twice.
    lines = positioned.select("file_name", "n_header", *positions, F.inline_outer("lines"))
    return check_lines(lines.where(F.col("line_no").isNotNull()))


def read_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions of every valid data line; invalid lines are dropped.

    Columns: ``file_name, line_no, country, year, category, flow, amount``.
    Text values are kept exactly as delivered.
    """
    return checked_lines(lines).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def read_transactions_lenient(lines: DataFrame) -> DataFrame:
    """Every non-empty data line, with null for each missing or unparseable value.

    Values are matched to header names by position; fields beyond the header's
    count are ignored. Rows with no null value and exactly as many fields as
    the header are the rows of ``read_transactions``.
    """
    return checked_lines(lines).select(*PARSED_COLUMNS)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line that ``read_transactions`` drops, as delivered.

    Columns: ``file_name, line_no, line, reason``; ``reason`` names the first
    check that failed.
    """
    return checked_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


VALID = "valid"
REJECTED = "rejected"


def lines_with_verdict(lines: DataFrame) -> DataFrame:
    """Every non-empty data line once, for writing both outcomes in one pass.

    Columns: the parsed columns, ``line`` and ``reason`` (both null for a
    valid line, so the typed table does not carry the raw text) and
    ``verdict`` (``valid`` or ``rejected``).
    """
    checked = checked_lines(lines)
    rejected = F.col("reason").isNotNull()
    return checked.select(
        *PARSED_COLUMNS,
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(VALID)).alias("verdict"),
    )


def feed_file_header_check(lines: DataFrame, expected: list[str] = EXPECTED_FEED_COLUMNS) -> DataFrame:
    """Per delivered file: header fields, missing and extra names, data and valid line counts.

    The header table is built once (a checkpoint) and serves both the
    validation and the header columns of the result.
    """
    checkpoint_root(lines.sparkSession)
    headers = file_headers(lines).checkpoint(eager=True)
    counts = checked_lines(lines, headers).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid_lines"),
    )
    expected_names = F.array(*[F.lit(name) for name in expected])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    # A file appears on the header side, the count side or both (a header-only
    # file has no data lines; a file without line 1 has no header).
    return (
        headers.select("file_name", "header")
        .join(counts, "file_name", "full")
        .select(
            "file_name",
            header.alias("header_columns"),
            F.filter(expected_names, lambda name: ~F.array_contains(header, name)).alias("missing_columns"),
            F.filter(header, lambda name: ~F.array_contains(expected_names, name)).alias("extra_columns"),
            F.coalesce(F.col("n_data_lines"), F.lit(0)).alias("n_data_lines"),
            F.coalesce(F.col("n_valid_lines"), F.lit(0)).alias("n_valid_lines"),
        )
    )
