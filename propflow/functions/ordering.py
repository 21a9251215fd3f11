"""Top-1-per-key selection with an explicit, total ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _since_epoch(c: Column) -> Column:
    # An interval, which can be negated; subtracting zone-free times uses no session time zone.
    return c - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def order_key(*terms, largest: bool = False) -> Column:
    """A struct whose natural order is the wanted row order.

    Each term is ``(column, "asc"|"desc", nulls_last)``. With ``largest=False``
    the smallest struct is the preferred row (use with ``min_by``); descending
    terms must be timestamps and are negated. With ``largest=True`` the
    largest struct wins (``max_by``); ascending terms must then be timestamps.
    NULL placement is explicit through a flag before each value.
    """
    fields = []
    for i, (c, direction, nulls_last) in enumerate(terms):
        c = F.col(c) if isinstance(c, str) else c
        # A preferred non-NULL must sort before (min) or after (max) a NULL.
        prefer_value = nulls_last
        flag = c.isNull() if (prefer_value != largest) else c.isNotNull()
        fields.append(flag.alias(f"n{i}"))
        flip = (direction == "desc") != largest
        fields.append((-_since_epoch(c) if flip else c).alias(f"v{i}"))
    return F.struct(*fields)


def pick_one(df: DataFrame, keys, key: Column, columns=None, largest: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``key`` is smallest (or largest).

    A grouped ``min_by``/``max_by``: Spark aggregates partially on the map side,
    by sorting, so repeated keys are reduced before the shuffle. ``key`` must be a total order on the rows that differ.
    """
    columns = columns or list(df.columns)
    rest = [c for c in columns if c not in keys]
    pick = F.max_by if largest else F.min_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*rest), key).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*columns)
