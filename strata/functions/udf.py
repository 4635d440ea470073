"""User-supplied scalar functions, run as Arrow-batched pandas UDFs.

Python runs here only where a user brings their own per-value logic; every batch is
handed over as a pandas Series, never one row at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

#: Characters treated as white space around titles: space, tab, LF, CR, FF.
TITLE_SPACE = " \t\n\r\f"
_YEAR_SUFFIX = re.compile(r"\(([0-9]{4})\)$")

RELEASE_TYPE = StructType([StructField("release_year", IntegerType()), StructField("clean_title", StringType())])


def apply_udf(
    df: DataFrame,
    fn: Callable[..., pd.Series | pd.DataFrame],
    cols: Sequence[str],
    return_type: DataType,
    name: str,
) -> DataFrame:
    """Add column ``name`` = ``fn`` applied batch-wise to ``cols`` (pandas in, pandas out)."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def split_release_year(title: str | None) -> tuple[int | None, str | None]:
    """('War (1914) (2001)') -> (2001, 'War (1914)'): the trailing four-digit year in
    parentheses, after trailing white space is removed, and the bare title."""
    if title is None:
        return None, None
    body = title.rstrip(TITLE_SPACE)
    m = _YEAR_SUFFIX.search(body)
    if m:
        return int(m.group(1)), body[: m.start()].strip(TITLE_SPACE)
    return None, title.strip(TITLE_SPACE)


def release_year_batch(titles: pd.Series) -> pd.DataFrame:
    """Batch form of :func:`split_release_year` for a pandas UDF returning a struct."""
    parts = [split_release_year(t) for t in titles]
    years = pd.array([p[0] for p in parts], dtype="Int32")
    return pd.DataFrame({"release_year": years, "clean_title": [p[1] for p in parts]})


def release_year_column(title: Column) -> Column:
    """The struct (release_year, clean_title) of a title column."""
    return F.pandas_udf(release_year_batch, returnType=RELEASE_TYPE)(title)
