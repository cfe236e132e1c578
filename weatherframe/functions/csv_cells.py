"""Splitting CSV lines into cells.

``from_csv`` requires a fixed schema, but the number and order of columns here vary from file to
file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_QUOTED_CELL_PATTERN = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of cell values.

    A cell may be enclosed in double quotes, with embedded quotes escaped by doubling. An
    unterminated quoted cell extends to the end of the line.
    """
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )
