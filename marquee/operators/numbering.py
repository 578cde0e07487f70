"""Gap-free sequence numbers without sorting a whole group in one task.

A plain ``row_number()`` over a window partitioned by a few values (such as
``kind``) sends every row of a value to a single task. Here rows are cut into
buckets of the full ordering key, numbered bucket by bucket, and a small table
of per-bucket totals turns the local numbers into global ones by prefix sums.

Bucket boundaries are splitters drawn from a sample of the key (the rows with
the smallest key hashes: uniform, deterministic and of bounded size, found
with one ranked limit and sorted on the driver, as Spark's own range
partitioner does with its sample). Buckets therefore hold similar numbers of
rows whatever the key distribution: a burst of rows at one instant, or one
group holding a third of all rows, is split by the later key columns like any
other range. The same sample estimates the row count, which sets the number
of buckets (about one per ``ROWS_PER_BUCKET`` rows). Each row's bucket is a
pure function of its key values, so every branch of a plan and every retried
task computes the same buckets.

The ordering key should be unique (end it with an id).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows a single bucket is meant to hold; one task numbers one bucket.
ROWS_PER_BUCKET = 1 << 20
#: Upper bound on buckets (the splitter comparison tree grows with it).
MAX_BUCKETS = 4096
#: Sampled keys per bucket when choosing splitters, and the first sample size.
SAMPLES_PER_BUCKET = 32
FIRST_SAMPLE = 4096


def _bottom_hashes(df: DataFrame, keys: list[str], size: int) -> list[tuple]:
    """The ``size`` rows with the smallest key hash: ``(key..., hash)`` tuples."""
    return [tuple(r) for r in df.select(*keys, F.xxhash64(*keys).alias("_h")).orderBy("_h").limit(size).collect()]


def _estimate_rows(sample: list[tuple], size: int) -> float:
    """Row count from a bottom-k hash sample (k-th smallest of uniform hashes)."""
    if len(sample) < size:
        return float(len(sample))
    kth = (sample[-1][-1] + 2**63) / 2**64
    return (size - 1) / max(kth, 1e-18)


def _order_key(t: tuple) -> tuple:
    return tuple((v is not None, v) for v in t)


def splitters(df: DataFrame, keys: list[str], buckets: int | None = None) -> list[tuple]:
    """Key tuples splitting ``df`` into ranges of similar size: ``buckets - 1``
    of them when given, else one per ``ROWS_PER_BUCKET`` estimated rows."""
    sample = _bottom_hashes(df, keys, FIRST_SAMPLE)
    if buckets is None:
        buckets = min(MAX_BUCKETS, max(1, math.ceil(_estimate_rows(sample, FIRST_SAMPLE) / ROWS_PER_BUCKET)))
    if buckets <= 1 or not sample:
        return []
    wanted = buckets * SAMPLES_PER_BUCKET
    if wanted > FIRST_SAMPLE and len(sample) == FIRST_SAMPLE:
        sample = _bottom_hashes(df, keys, wanted)
    ordered = sorted((t[:-1] for t in sample), key=_order_key)
    step = len(ordered) / buckets
    picked = {ordered[int(i * step)] for i in range(1, buckets) if int(i * step) < len(ordered)}
    return sorted(picked, key=_order_key)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{value!r}D"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def bucket_of(keys: list[str], bounds: list[tuple], types: list[str] | None = None) -> Column:
    """Index of the range holding each row's key: a balanced tree of struct
    comparisons (structs compare field by field, nulls first), about
    log2(len(bounds)) comparisons per row, passed to Spark as one expression.
    ``types`` are the key columns' SQL types, so literals compare as equals."""
    types = types or [None] * len(keys)
    row = "named_struct(" + ", ".join(f"'{k}', `{k}`" for k in keys) + ")"

    def value(v, t: str | None) -> str:
        return _sql_literal(v) if t is None else f"CAST({_sql_literal(v)} AS {t})"

    def bound(b: tuple) -> str:
        return "named_struct(" + ", ".join(f"'{k}', {value(v, t)}" for k, v, t in zip(keys, b, types)) + ")"

    def tree(lo: int, hi: int) -> str:
        # rows here lie at or above bounds[lo-1] and below bounds[hi]
        if lo == hi:
            return str(lo)
        mid = (lo + hi + 1) // 2
        return f"CASE WHEN {row} < {bound(bounds[mid - 1])} THEN {tree(lo, mid - 1)} ELSE {tree(mid, hi)} END"

    return F.expr(tree(0, len(bounds)))


def _plain_keys(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Copies of the key columns as plain values (timestamps as microseconds,
    dates as day numbers), so splitters survive the trip through the driver
    unchanged whatever the time zones involved."""
    types = dict(df.dtypes)
    values = []
    for c in columns:
        kind = types[c]
        values.append(F.unix_micros(c) if kind.startswith("timestamp") else F.unix_date(c) if kind == "date" else F.col(c))
    names = [f"_k{i}" for i in range(len(columns))]
    return df.withColumns(dict(zip(names, values))), names


def running_offsets(
    df: DataFrame,
    group: list[str],
    order: list[str],
    weight: Column | None = None,
    name: str = "offset",
    buckets: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the total ``weight`` (1 per row by default) of the rows
    before this one in its group, in ``order``.

    ``sample_from`` may name a cheaper relation with the same key columns (for
    example the input before filters and joins) to draw the splitters from;
    any splitters give correct numbers, a sample of similar rows keeps the
    buckets balanced.
    """
    keyed, keys = _plain_keys(df, [*group, *order])
    source = keyed if sample_from is None else _plain_keys(sample_from, [*group, *order])[0]
    bounds = splitters(source, keys, buckets)
    weight = F.lit(1) if weight is None else weight
    if not bounds:
        # fewer rows than one bucket holds: a single window is the cheapest plan
        before_row = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum(weight.cast("long")).over(before_row), F.lit(0)).cast("long"))
    types = dict(keyed.dtypes)
    bucket = bucket_of(keys, bounds, [types[k] for k in keys])
    b = keyed.withColumns({"_w": weight.cast("long"), "_bucket": bucket}).drop(*keys)
    totals = b.groupBy(*group, "_bucket").agg(F.sum("_w").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    # a null in the group columns is a group like any other
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    bases = bases.withColumnsRenamed({g: f"_g{i}" for i, g in enumerate(group)} | {"_bucket": "_b"})
    out = local.join(bases, [F.col("_bucket") == F.col("_b"), *same])
    return out.withColumn(name, (F.col("_base") + F.col("_local")).cast("long")).drop(
        "_w", "_bucket", "_base", "_local", "_b", *(f"_g{i}" for i in range(len(group)))
    )


def sequence_numbers(df: DataFrame, group: list[str], order: list[str], name: str = "seq",
                     buckets: int | None = None, sample_from: DataFrame | None = None) -> DataFrame:
    """Number rows 1..N within each group in ``order`` (see :func:`running_offsets`)."""
    out = running_offsets(df, group, order, name="_offset", buckets=buckets, sample_from=sample_from)
    return out.withColumn(name, F.col("_offset") + 1).drop("_offset")
