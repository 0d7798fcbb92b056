"""Split CSV text into records and cells.

Spark's CSV source applies one positional schema to all files and does not expose per-row cell
counts. Each sheet has its own header, and rows with the wrong cell count must be detected, so
these expressions are used instead. All quantifiers are possessive, which keeps matching linear.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted section only at the start of a cell; elsewhere it is a literal character.
_CELL = r'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_CELL}(?:,{_CELL})*+"


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text with LF line endings into raw records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.regexp_replace(F.substr(cell, F.lit(2)), '"("?)', "$1")
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def split_csv_cells(record: Column) -> Column:
    """Split a raw record into unquoted cells without trimming whitespace."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_cells, _unquote_cell)
    ).otherwise(F.split(record, ","))
