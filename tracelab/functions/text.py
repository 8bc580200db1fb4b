"""Column functions for text fields: strict number parsing and blank handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-token patterns; Spark's own casts trim blanks and accept more forms
# (e.g. '1.0' as an integer), so a token must match first and cast second.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NULL_TOKEN = "NULL"


def _up_to(limit: int) -> str:
    """Pattern of the whole numbers from 0 to ``limit``, leading zeros allowed.

    A number is in range if it has fewer digits than the limit, or if it has as
    many and the first digit that differs is smaller.
    """
    digits = str(limit)
    rest = len(digits) - 1
    smaller = [f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{rest - i}}}" for i, d in enumerate(digits) if d > "0"]
    return f"0*(?:[0-9]{{1,{rest}}}|{'|'.join(smaller)}|{digits})"


def _integer(bits: int) -> str:
    most = 2 ** (bits - 1)
    return f"(?:[+]?{_up_to(most - 1)}|-{_up_to(most)})"


# Tokens that ``parse_number`` gives a value, as parts of a pattern for a whole line.
NUMBERS = {
    "int": _integer(32),
    "bigint": _integer(64),
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR, ...)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_number(token: Column, spark_type: str) -> Column:
    """Token as ``spark_type`` ('int', 'bigint', 'double'), null when it does not parse
    fully or lies outside the type's range."""
    pattern = DECIMAL_PATTERN if spark_type == "double" else INTEGER_PATTERN
    return F.when(token.rlike(pattern), token.try_cast(spark_type))


def field_value(token: Column, spark_type: str, empty_is_null: bool = True) -> Column:
    """Value of one delimited field.

    ``NULL`` is null.  An empty token is null for numbers and the empty
    string for text.  A number token that does not parse fully gives null.
    """
    if spark_type == "string":
        return F.when(token == NULL_TOKEN, F.lit(None).cast("string")).otherwise(token)
    is_null = (token == NULL_TOKEN) | (token == "") if empty_is_null else F.lit(False)
    return F.when(is_null, F.lit(None).cast(spark_type)).otherwise(parse_number(token, spark_type))
