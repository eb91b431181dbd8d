"""SQL expressions for reading the name-value pairs in the ``cells`` column of an intake line.

Names are matched case-insensitively and are not trimmed. If a name is duplicated, the first cell is used.
``names`` is ``CELL_NAMES_SQL``, or a column that holds its result.
"""

from collections.abc import Iterable

from quadrangle.functions.text import sql_string_literals

CELL_NAMES_SQL = "coalesce(transform(cells, cell -> lower(cell.name)), array())"
"""Lowercased names in cell order. A null array is treated as empty; a null cell has a null name."""


def has_cell_sql(names: str, column: str) -> str:
    return f"array_position({names}, '{column}') > 0"


def cell_text_sql(names: str, column: str) -> str:
    """Build SQL that returns a column's raw value, or null if it is omitted or explicitly null."""
    return f"get(cells, int(array_position({names}, '{column}')) - 1).value"


def has_invalid_cell_name_sql(names: str, columns: Iterable[str]) -> str:
    """Build SQL that checks whether any cell name is null, duplicated or not in ``columns``."""
    return f"size(array_intersect({names}, array({sql_string_literals(*columns)}))) < size({names})"
