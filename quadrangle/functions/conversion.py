"""SQL expressions for strictly casting input values to column types.

Spark's casts accept many values that an insert must reject, such as ``1e2`` for a price or ``2025-9``
for a date. Strings are therefore validated against the target type's format before casting.
"""

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# The accepted format of each type, after surrounding spaces are trimmed.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE}[ T]{_TIME}",
}

# Except for strings, casts are only allowed within a type family.
_TYPE_FAMILIES = {
    "number": ("tinyint", "smallint", "int", "bigint", "decimal", "float", "double"),
    "time": ("date", "timestamp", "timestamp_ntz"),
}


def parse_text_sql(text: str, sql_type: str) -> str:
    """Build SQL that parses a string as ``sql_type``.

    The result is null if the input is null, malformed, an invalid date or out of range.
    Decimals are rounded half away from zero to the scale of the type.
    """
    if sql_type == "string":
        return text
    pattern = TYPE_PATTERNS[sql_type.partition("(")[0]]
    return rf"if(trim({text}) RLIKE r'\A{pattern}\z', try_cast(trim({text}) AS {sql_type}), NULL)"


def _get_type_family(sql_type: str) -> str:
    return next(
        (
            family
            for family, types in _TYPE_FAMILIES.items()
            if sql_type.partition("(")[0] in types
        ),
        sql_type,
    )


def conversion_sql(value: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts a value to ``target_type``, yielding null if it cannot be converted."""
    if source_type == "string":
        return parse_text_sql(value, target_type)
    if target_type != "string" and _get_type_family(source_type) != _get_type_family(
        target_type
    ):
        return f"CAST(NULL AS {target_type})"
    converted = f"try_cast({value} AS {target_type})"
    # Casting to an integer type would silently truncate the fractional part.
    return (
        f"if({converted} = {value}, {converted}, NULL)"
        if target_type.endswith("int")
        else converted
    )
