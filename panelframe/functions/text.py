"""Name comparison rules.

Names compare case-insensitively with trailing spaces ignored, so a name's
comparison key is its lower-case form without trailing spaces.  Accented
letters stay distinct from plain ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Lower-case name with trailing spaces removed."""
    return F.rtrim(F.lower(name))


def substring_key(name: Column, start: int, length: int) -> Column:
    """Characters ``start`` to ``start + length - 1`` (1-based) as a comparison key."""
    return name_key(F.substring(name, start, length))


def collated_substring_key(name: Column, start: int, length: int,
                           collation: str = "UNICODE_CI_RTRIM") -> Column:
    """The substring under a linguistic collation.

    ``UNICODE_CI_RTRIM`` orders by the Unicode collation algorithm, ignores
    letter case and trailing spaces and keeps accents significant, which is how
    common case-insensitive, accent-sensitive server collations order names.
    """
    return F.collate(F.substring(name, start, length), collation)


def contains_any_case(text: Column, needle: str) -> Column:
    """True when ``needle`` occurs in ``text`` ignoring ASCII and Unicode case."""
    return F.lower(text).contains(needle.lower())


def contains_exact(text: Column, needle: str) -> Column:
    """True when ``needle`` occurs in ``text`` byte for byte.

    Written as ``contains`` so the predicate reaches the Parquet scan.
    """
    return text.contains(needle)


def name_in(name: Column, names: Iterable[str]) -> Column:
    """True when the name's comparison key equals one of ``names`` ignoring case."""
    return name_key(name).isin([n.lower() for n in names])
