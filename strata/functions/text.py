"""String helpers: literal splitting and word tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numeric import ColumnOrName, _col


def split_list(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator, keeping every piece as given (empty pieces included);
    a null string gives a null list."""
    return F.split(_col(c), re.escape(sep), -1)


def space_words(c: ColumnOrName) -> Column:
    """Pieces of a string split at each U+0020 space, with empty pieces dropped.
    Case, accents and punctuation are kept; tabs and other white space do not separate."""
    return F.filter(F.split(_col(c), " ", -1), lambda w: w != "")
