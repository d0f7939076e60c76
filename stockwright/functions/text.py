"""Helpers for manually entered text: normalize names and SKUs into join keys, and parse dates and numbers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's `trim` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def strip_whitespace_sql(name: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace from the column."""
    # Trimming by a character set costs more than the rest of the scan. Skip it when the first and
    # last bytes are visible ASCII: such values cannot be padded, and they are by far the common case.
    quoted = f"`{name}`"
    is_trimmed = f"{quoted} >= '!' AND {quoted} < '~' AND substr(binary({quoted}), -1) BETWEEN X'21' AND X'7E'"
    return f"if({is_trimmed}, {quoted}, btrim({quoted}, '{WHITE_SPACE}'))"


def _to_key_column(name: str, key_sql: str) -> Column:
    # Spark adds a null check on every join key at the scan. Handling null explicitly reduces that to
    # a check on the source column, so the key is computed once per row instead of twice.
    return F.expr(f"if(`{name}` IS NULL, NULL, coalesce({key_sql}, ''))")


def to_upper_key(name: str) -> Column:
    """Uppercase the column for use as a join key."""
    return _to_key_column(name, f"upper(`{name}`)")


def folded(name: str) -> Column:
    """Trim and uppercase the column. This is the normalized form used for most join keys."""
    return _to_key_column(name, f"upper({strip_whitespace_sql(name)})")


def blank_if_equals_key(text: Column, key_col: str) -> Column:
    """Return `text`, or '' if it equals its normalized key. With the key, this identifies spellings compactly."""
    # Handle null explicitly for the same reason as in `_to_key_column`.
    return F.when(
        text.isNotNull(), F.coalesce(F.when(text != F.col(key_col), text), F.lit(""))
    )


def date_sql(name: str) -> str:
    """Return the SQL expression for `parse_date`."""
    return f"if(`{name}` RLIKE r'{DATE_PATTERN}', try_cast(`{name}` AS DATE), NULL)"


def parse_date(name: str) -> Column:
    """Parse a year-month-day string, with or without zero padding. Invalid dates become null."""
    return F.expr(date_sql(name))


def number_sql(name: str) -> str:
    """Return the SQL expression for `parse_number`."""
    cast_sql = f"try_cast(`{name}` AS DOUBLE)"
    return f"if(`{name}` RLIKE r'{NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"


def parse_number(name: str) -> Column:
    """Parse a finite decimal number as a double. Anything else, such as '1,5' or 'NaN', becomes null."""
    return F.expr(number_sql(name))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal `substrings`."""
    conditions = [F.contains(text, F.lit(substring)) for substring in substrings]
    return reduce(or_, conditions) if conditions else F.lit(False)


def replace_values(
    text: Column, replacements: Mapping[str, str], condition: Column | None = None
) -> Column:
    """Replace exact matches using `replacements`, optionally only in rows that satisfy `condition`."""
    if not replacements:
        return text
    mapped = F.try_element_at(
        F.create_map(
            *(F.lit(value) for pair in replacements.items() for value in pair)
        ),
        text,
    )
    if condition is not None:
        mapped = F.when(condition, mapped)
    # Handle null explicitly for the same reason as in `_to_key_column`.
    return F.when(text.isNotNull(), F.coalesce(mapped, text, F.lit("")))
