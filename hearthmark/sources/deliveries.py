"""Read and parse CSV deliveries as rows of (file_path, line_no, line).

``spark.read.csv`` applies one schema by position to all files in a directory, so a delivery with reordered columns
would be silently misread. This module parses each file using its own header, all within a single query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmark.functions.scalars import to_number
from hearthmark.functions.sql import comma_join, with_columns, exprs, text, text_array
from hearthmark.operators.scan import with_row_number
from hearthmark.operators.skew import broadcast_if_small, spread
from hearthmark.session import configure, materialize

# Only this token and empty cells are parsed as null. "None", "null" and "N/A" are regular values.
NULL_TOKEN = "NA"

# Groups lines into fixed-size blocks, each processed by one task, regardless of file length.
LINE_BLOCK = "floor(line_no / 4096)"

_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_CELL = rf",((?:{_QUOTED})?+[^,]*+)"


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read text files under ``folder`` recursively and number their lines. Large files are split across tasks."""
    raw_df = configure(spark).read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    lines = raw_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    numbered_df = with_row_number(
        lines, ["file_path"], ["read_order"], "line_no", block="split_start"
    )
    return materialize(numbered_df.select("file_path", "line_no", "line"))


def split_cells(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted cells. An unclosed quote extends to the end of the line."""
    unquoted_cell = (
        f"""replace(regexp_replace(cell, {text("^" + _QUOTED)}, '$1'), '""', '"')"""
    )
    quote_aware_split = f"""
        transform(regexp_extract_all(concat(',', {line}), {text(_CELL)}, 1),
                  cell -> if(startswith(cell, '"'), {unquoted_cell}, cell))"""
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def cell_at(position: str) -> str:
    """Return SQL for the cell at a 1-based position. Missing columns and missing, empty or NA cells yield null."""
    cell = f"get(cells, {position} - 1)"
    return f"if({cell} IN ('', '{NULL_TOKEN}'), NULL, {cell})"


class CsvFiles:
    """CSV parser that resolves ``selected_columns`` against each file's header.

    ``headers`` has one row per file, with its distinct column ``names`` and their 1-based positions in ``places``.
    For duplicate column names, the first occurrence is used.
    """

    def __init__(self, lines: DataFrame, selected_columns: Sequence[str] = ()) -> None:
        self._wanted = list(selected_columns)
        lines = lines.where("line != ''")
        first_lines = lines.groupBy("file_path").agg(
            *exprs("min(struct(line_no, line)) AS first")
        )
        self.headers = materialize(
            first_lines.selectExpr(
                "file_path",
                "first.line_no AS header_no",
                f"{split_cells('first.line')} AS header",
            ).selectExpr(
                "file_path",
                "header_no",
                "array_distinct(header) AS names",
                "transform(array_distinct(header), name -> int(array_position(header, name))) AS places",
                f"transform({text_array(selected_columns)}, name -> int(array_position(header, name))) AS wanted_places",
            )
        )
        joined_df = spread(lines, "file_path", "line_no").join(
            broadcast_if_small(self.headers), "file_path"
        )
        self._rows = with_columns(
            joined_df.where("line_no > header_no"), cells=split_cells("line")
        )

    def rows(self, numeric_columns: Sequence[str] = ()) -> DataFrame:
        """Return the data rows as ``cells`` arrays, joined with their file's header metadata.

        ``numbers`` holds the parsed ``numeric_columns``, a subset of the selected columns. Non-numeric values are null.
        """
        raw_values = f"CAST(array({comma_join(map(self.value, numeric_columns))}) AS ARRAY<STRING>)"
        return with_columns(
            self._rows, numbers=f"transform({raw_values}, cell -> {to_number('cell')})"
        )

    def value(self, column: str) -> str:
        """Return SQL for the string value of a selected column, to be evaluated against :meth:`rows`."""
        return cell_at(f"wanted_places[{self._wanted.index(column)}]")
