"""Column expressions for parsing and formatting the library's text formats."""

from tessera.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    adjacency_fields,
    cell_fields,
    decimal_text,
    delimited_line,
    fields,
    line_is_valid,
    link_fields,
    parse_decimal,
    parse_integer,
    strip_one_cr,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "adjacency_fields",
    "cell_fields",
    "decimal_text",
    "delimited_line",
    "fields",
    "line_is_valid",
    "link_fields",
    "parse_decimal",
    "parse_integer",
    "strip_one_cr",
]
