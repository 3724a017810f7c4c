"""Column expressions that parse, validate and format text lines.

All of them are built-in Spark expressions (regular expressions, ``split``,
``try_cast``, higher-order array functions), so they run inside the JVM on
whole columns; nothing here calls back into Python per row.

Line rules shared by every reader:

* one trailing carriage return is dropped, nothing else is trimmed;
* an integer is an optional sign and ASCII digits (leading zeros allowed)
  that fits a signed 64-bit number;
* a decimal is an optional sign, digits with an optional fraction and an
  optional exponent, and must be finite as a double (no NaN or Infinity);
* fields are separated by single commas and may hold no white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns.  ``\z`` anchors at the very end of the text: Java's ``$``
# would also match before a final line terminator such as a carriage return.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def parse_integer(token: Column | str) -> Column:
    """A 64-bit integer from a strict token, NULL when the token is not one."""
    token = _col(token)
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def parse_decimal(token: Column | str) -> Column:
    """A finite double from a strict decimal token, NULL otherwise."""
    token = _col(token)
    value = token.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(token.rlike(DECIMAL_PATTERN) & finite, value)


def fields(line: Column | str) -> Column:
    """Comma-separated fields of a line (after dropping one trailing CR), empty fields kept."""
    return F.split(strip_one_cr(line), ",", -1)


def cell_fields(line: Column | str) -> Column:
    """A struct ``(i, j, v, ok)`` for an ``i,j,v`` matrix line; ``ok`` marks a valid line."""
    parts = fields(line)
    i = parse_integer(F.get(parts, 0))
    j = parse_integer(F.get(parts, 1))
    v = parse_decimal(F.get(parts, 2))
    ok = (F.size(parts) == 3) & i.isNotNull() & j.isNotNull() & v.isNotNull()
    return F.struct(i.alias("i"), j.alias("j"), v.alias("v"), ok.alias("ok"))


def link_fields(line: Column | str) -> Column:
    """A struct ``(src, weight, dst, ok)`` for a ``src,weight,dst`` edge line."""
    parts = fields(line)
    src = parse_integer(F.get(parts, 0))
    weight = parse_integer(F.get(parts, 1))
    dst = parse_integer(F.get(parts, 2))
    ok = (F.size(parts) == 3) & src.isNotNull() & weight.isNotNull() & dst.isNotNull()
    return F.struct(src.alias("src"), weight.alias("weight"), dst.alias("dst"), ok.alias("ok"))


def adjacency_fields(line: Column | str) -> Column:
    """A struct ``(id, neighbors, ok)`` for a ragged ``id,n1,n2,...`` line.

    Each token is checked on its own rather than with one pattern over the
    whole line: lines reach tens of thousands of characters, and a repeated
    group in a Java regular expression recurses once per repetition.
    """
    numbers = F.transform(fields(line), lambda t: parse_integer(t))
    ok = F.forall(numbers, lambda x: x.isNotNull())
    return F.struct(
        F.get(numbers, 0).alias("id"),
        F.slice(numbers, 2, F.greatest(F.size(numbers) - 1, F.lit(0))).alias("neighbors"),
        ok.alias("ok"),
    )


def line_is_valid(dataset: Column | str, line: Column | str) -> Column:
    """Whether a landed line passes its dataset's fixed schema."""
    dataset = _col(dataset)
    return (
        F.when(dataset.isin("m", "n"), cell_fields(line)["ok"])
        .when(dataset == "links", link_fields(line)["ok"])
        .when(dataset == "adjacency", adjacency_fields(line)["ok"])
        .otherwise(F.lit(False))
    )


def decimal_text(value: Column | str) -> Column:
    """A double as text that reads back to the same double; NULL becomes ''."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def delimited_line(*columns: Column | str, sep: str = ",") -> Column:
    """Columns joined by ``sep``; a NULL becomes an empty field, unlike ``concat_ws``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])
