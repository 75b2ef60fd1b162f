"""Running totals in a global order without a single-partition window.

A window ordered over the whole table puts every row in one task. Instead:

1. approximate quantiles of the ordering key split it into ``n_buckets`` ranges (the boundaries
   come back to the driver as at most ``n_buckets`` numbers and are used as literals);
2. each row gets its range number (binary search, ``Bucketizer``);
3. the per-range totals (one row per range) are accumulated into offsets, a table whose size is
   bounded by ``n_buckets`` and therefore safe to broadcast;
4. a window partitioned by range computes the running total inside each range, plus its offset.

Boundaries only balance the ranges; the result is exact whatever they are, because range numbers
never decrease along the key and ties inside a range are ordered by the tie-break columns.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge.session import default_parallelism

DEFAULT_BUCKETS = None  # None: the session's shuffle partition count
_KEY = "_order_key"
_BUCKET = "_order_bucket"


def _boundaries(df: DataFrame, key: str, n_buckets: int, relative_error: float) -> list[float]:
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.approxQuantile(key, probs, relative_error)
    return sorted({float(q) for q in qs if q is not None})


def running_totals(df: DataFrame, key: Column, values: dict[str, Column], descending: bool = False,
                   tie_break: list[Column] | None = None, n_buckets: int | None = DEFAULT_BUCKETS,
                   relative_error: float = 0.001, inclusive: bool = True) -> DataFrame:
    """Add ``cum_<name>`` for each value: its sum over all rows before (and, if inclusive, at) each row.

    Rows are ordered by ``key`` (a numeric column), then ``tie_break``. Also adds ``total_<name>``,
    the sum over all rows.
    """
    tie_break = tie_break or []
    n_buckets = n_buckets or default_parallelism(df.sparkSession)
    keyed = df.withColumn(_KEY, key.cast("double"))
    for name, value in values.items():
        keyed = keyed.withColumn(f"_v_{name}", value)
    inner = _boundaries(keyed.where(F.col(_KEY).isNotNull()), _KEY, n_buckets, relative_error)
    if inner:
        splits = [float("-inf")] + inner + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET, handleInvalid="keep").transform(keyed)
        bucketed = bucketed.withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
    else:
        bucketed = keyed.withColumn(_BUCKET, F.lit(0))

    totals = bucketed.groupBy(_BUCKET).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        _BUCKET,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values],
        *[F.sum(f"_t_{n}").over(everything).alias(f"total_{n}") for n in values])

    key_order = F.col(_KEY).desc() if descending else F.col(_KEY).asc()
    within = Window.partitionBy(_BUCKET).orderBy(key_order, *tie_break).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = bucketed.join(F.broadcast(offsets), _BUCKET)
    for n in values:
        out = out.withColumn(f"cum_{n}", F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)))
    drop = [_KEY, _BUCKET] + [f"_v_{n}" for n in values] + [f"_o_{n}" for n in values]
    return out.drop(*drop)
