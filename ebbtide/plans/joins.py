"""Join helpers that keep large tables from being broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.schema import KEYS

# Most rows a narrow per-file or per-key table may have before it is shuffled
# instead of broadcast (a few hundred bytes a row keeps it well under 200 MB).
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_bounded(small: DataFrame, row_bound: int,
                         limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when ``row_bound`` proves it fits.

    ``row_bound`` must be an upper bound on the rows of ``small`` obtained
    cheaply, e.g. the size of the metadata table it was derived from.  Above
    the limit the table is left to a shuffle join, where AQE's skew handling
    splits hot keys of the large side.
    """
    return F.broadcast(small) if row_bound <= limit else small


def join_weeks(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables of community-weeks on their keys by a shuffle.

    Their files are packed so well that Spark takes tables of millions of rows
    for small ones, which it would gather and unpack on the driver to broadcast.
    """
    return left.join(right.hint("merge"), KEYS, how)
