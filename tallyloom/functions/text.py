"""Parsers for manually entered text. Malformed input returns null and never raises an error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)

from tallyloom.functions.columns import Expression, as_column

# Placeholder strings that represent missing values in exported data.
NULL_MARKERS = ("null", "NaN")


def null_if_blank(
    text: Expression, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Return null if the text is empty, all spaces or exactly one of `null_markers`; otherwise return it unchanged."""
    text = as_column(text)
    return when((trim(text) != "") & ~text.isin(*null_markers), text)


def parse_decimal(text: Expression, data_type: str) -> Column:
    """Keep only digits and dots, then cast to `data_type`: '6.1 KM' becomes 6.1, '1.2.5km' becomes null."""
    return regexp_replace(as_column(text), "[^0-9.]+", "").try_cast(data_type)


def parse_int(text: Expression) -> Column:
    """Keep only digits, then cast to int: '14 mins' becomes 14."""
    return regexp_replace(as_column(text), "[^0-9]+", "").try_cast("int")


def parse_id_list(text: Expression) -> Column:
    """Parse a comma-separated list into a non-null array of ints, preserving order.

    Spaces are ignored. Entries that do not consist of one to nine digits are skipped.
    """
    entries = coalesce(replace(as_column(text), lit(" ")), lit(""))
    return regexp_extract_all(entries, lit("(?<![^,])[0-9]{1,9}(?![^,])"), 0).cast(
        "array<int>"
    )


def decode(
    code: Expression, mapping: Mapping, default: str | int | None = None
) -> Column:
    """Look up a code in a small static mapping, falling back to `default`."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup, as_column(code)), lit(default))
