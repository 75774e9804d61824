"""Text expressions: tokenising and label-code parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore: every other
# character, accented letters and non-breaking spaces included, separates words.
TOKEN_PATTERN = "[A-Za-z0-9_]+"
SEPARATOR_PATTERN = "[^A-Za-z0-9_]+"

ALL_DIGITS = "^[0-9]+$"


def raw_tokens(text: Column) -> Column:
    """Pieces of ``text`` between separators, with empty pieces at the ends; not lower-cased.

    Lower-casing must follow the split: Java maps a few non-ASCII letters
    (the Kelvin sign, dotted capital I) to ASCII when lower-casing.
    """
    return F.split(text, SEPARATOR_PATTERN)


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def target_labels(codes: Column, classes: Sequence[str]) -> Column:
    """The distinct comma-separated codes of ``codes`` that are exactly one of ``classes``."""
    wanted = F.array(*[F.lit(c) for c in classes])
    return F.array_distinct(F.filter(F.split(codes, ","), lambda c: F.array_contains(wanted, c)))
