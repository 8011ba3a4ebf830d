"""String helpers for empty values, whitespace and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD = r"[\p{L}\p{Nd}]+"


def is_non_empty(value: Column | str) -> Column:
    """Check that the value is neither NULL nor "". Whitespace counts as non-empty, and the result is never NULL."""
    column = F.col(value) if isinstance(value, str) else value
    return column.isNotNull() & (column != "")


def empty_to_null(value: Column | str) -> Column:
    """Replace empty strings with NULL."""
    return F.nullif(value, F.lit(""))


def null_to_empty(value: Column | str) -> Column:
    """Replace NULL with an empty string."""
    return F.coalesce(value, F.lit(""))


def strip(value: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return F.regexp_replace(value, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def split_and_strip(value: Column | str) -> Column:
    """Split a comma-separated string into stripped, non-empty items, preserving order."""
    items = F.transform(F.split(value, ","), strip)
    return F.array_remove(items, "")


def fold_spelling(value: Column | str) -> Column:
    """Normalise text for comparison by lowercasing, stripping and collapsing whitespace."""
    return F.regexp_replace(F.lower(strip(value)), r"\p{IsWhite_Space}+", " ")


def words(*texts: Column | str) -> Column:
    """Split the texts into lowercase alphanumeric tokens, preserving order. NULL yields no tokens."""
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(_WORD), 0)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as an array in ascending order."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )
