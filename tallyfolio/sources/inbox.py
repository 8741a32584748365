"""Parse the trade inbox: manually entered CSV sheets, stored as one row per delivered file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    expr,
    from_csv,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

from tallyfolio.functions.frames import with_columns_evaluated_once
from tallyfolio.functions.numbers import is_finite, parse_decimal
from tallyfolio.operators.lookup import Lookup
from tallyfolio.sources.schemas import SHEET_HEADINGS

_CELL_COLUMNS = [f"cell_{index}" for index in range(len(SHEET_HEADINGS))]
_LINE_SCHEMA = ", ".join(f"{cell} string" for cell in _CELL_COLUMNS)
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# from_csv pads short lines, truncates long ones and tolerates stray quotes, so also validate the line format.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_FULL_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(_CELL_COLUMNS) - 1}}}\z"
)

_NUMBER_COLUMNS = ("trade_price", "amount")
_LINES_PER_BLOCK = 10_000


def get_pending_files(inbox: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return inbox files not in ``processed_files``. That table keeps growing, so only IDs are anti-joined to it."""
    delivered_ids, processed_ids = (
        files.select("file_id").distinct() for files in (inbox, processed_files)
    )
    return Lookup(
        delivered_ids.join(processed_ids, "file_id", "left_anti"), ["file_id"]
    ).join(inbox, "left_semi")


def parse_sheets(deliveries: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its typed fields and any rejection ``reason``.

    Redelivered files are deduplicated. Fields are matched by header name, in any order. A file with an
    invalid header is rejected in full and reported as line 1.
    """
    numbered_lines = _split_into_line_blocks(deliveries).selectExpr(
        "*", "posexplode(lines) AS (offset, line)"
    )
    numbered_lines = numbered_lines.selectExpr(
        "file_id", "received_at", "places", "first_line + offset AS line_no", "line"
    )
    lines_to_parse = numbered_lines.filter(
        "places IS NULL OR (line_no > 1 AND line <> '')"
    )
    return _cast_fields(
        with_columns_evaluated_once(lines_to_parse, cells=_parse_csv_line(col("line")))
    )


def get_accepted_trades(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid trades with ``file_id``, ``line_no``, the ledger columns and any ``extra_columns``."""
    return lines.filter("reason IS NULL").select(
        "file_id", "line_no", *SHEET_HEADINGS, *extra_columns
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the files and lines that failed to parse, with their raw text and rejection reason."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )


def _split_into_line_blocks(deliveries: DataFrame) -> DataFrame:
    """Split each file into blocks of ``lines``, with its header indices in ``places``.

    Deduplication is per block, so the same shuffle also distributes a large file across many tasks.
    """
    lines = split(regexp_replace("content", r"^\ufeff", ""), r"\r?\n")
    sheets = deliveries.filter("content <> ''").select(
        "file_id", "received_at", lines.alias("lines")
    )
    sheets = with_columns_evaluated_once(
        sheets, headings=_parse_csv_line(col("lines")[0])
    )
    sheets = with_columns_evaluated_once(
        sheets, places=_header_indices(col("headings"))
    )
    block_starts_expr = f"explode(sequence(1, if(places IS NULL, 1, size(lines)), {_LINES_PER_BLOCK})) AS first_line"
    block_lines_expr = f"if(places IS NULL, array(array_join(lines, '\\n')), slice(lines, first_line, {_LINES_PER_BLOCK})) AS lines"
    blocks = sheets.selectExpr("*", block_starts_expr).selectExpr(
        "file_id", "received_at", "places", "first_line", block_lines_expr
    )
    return blocks.dropDuplicates(["file_id", "first_line"])


def _parse_csv_line(line: Column) -> Column:
    """Parse a line into an array of unquoted fields, or null if it has quotes and is malformed.

    Most lines have no quotes, and splitting those on commas is many times faster than the CSV parser.
    """
    record = array(from_csv(line, _LINE_SCHEMA, _CSV_OPTIONS))
    unquoted_fields = transform(
        record, lambda cells: array(*(cells[cell] for cell in _CELL_COLUMNS))
    )[0]
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_FULL_LINE_PATTERN), unquoted_fields
    )


def _header_indices(headings: Column) -> Column:
    """Return each ledger column's 0-based header index, or null unless the header has exactly the expected names."""
    expected = list(SHEET_HEADINGS.values())
    indices = transform(
        lit(expected), lambda heading: array_position(headings, heading).cast("int") - 1
    )
    return when(sort_array(headings) == lit(sorted(expected)), indices)


def _cast_fields(lines: DataFrame) -> DataFrame:
    raw_fields = {
        name: expr(f"nullif(get(cells, places[{index}]), '')")
        for index, name in enumerate(SHEET_HEADINGS)
    }
    typed_fields = {
        name: parse_decimal(text) if name in _NUMBER_COLUMNS else text
        for name, text in raw_fields.items()
    }
    is_valid_price, is_valid_amount = (
        raw_fields[name].isNull() | is_finite(name) for name in _NUMBER_COLUMNS
    )
    reason = (
        when(isnull("places"), "bad_header")
        .when(~array_size("cells").eqNullSafe(len(_CELL_COLUMNS)), "bad_fields")
        .when(is_valid_price & is_valid_amount, None)
        .otherwise("bad_number")
    )
    typed_lines = with_columns_evaluated_once(lines, **typed_fields)
    return typed_lines.select(
        "file_id",
        "received_at",
        "line_no",
        *SHEET_HEADINGS,
        "line",
        reason.alias("reason"),
    )
