"""Dense surrogate keys and key look-ups.

A surrogate key is the position of a row's natural id in ascending id order,
from 1 with no gaps. Numbering a whole table with one unpartitioned window
would move every row into a single task, so tables that grow are numbered in
range buckets instead: approximate quantiles of the id split it into buckets
of similar size, each bucket is numbered by its own window, and a running sum
over the (small) table of bucket sizes turns local positions into global ones.
Every step is deterministic, so the keys equal a global ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_expr(c: Column, bounds: list) -> Column:
    """Index of the first bound greater than ``c``: a balanced CASE tree, log2(n) comparisons."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))
    return build(0, len(bounds))


def quantile_bounds(df: DataFrame, id_col: str, buckets: int) -> list:
    """Approximate quantiles of ``id_col`` that split it into ``buckets`` ranges of similar size."""
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(id_col, probs, 10000).alias("q")).first()
    return sorted(set(v for v in (row["q"] or []) if v is not None))


def surrogate_key(df: DataFrame, id_col: str, key_col: str, buckets: int = 1,
                  what: str | None = None, bounds: list | None = None) -> DataFrame:
    """Add ``key_col``: the 1-based position of ``id_col`` in ascending order.

    A repeated or NULL id stops the job. ``buckets`` > 1 numbers the table in
    that many range buckets (for tables that grow); 1 uses a single window,
    which is right only for tables of fixed, small size. ``bounds`` may give
    the bucket boundaries (see :func:`quantile_bounds`); they only decide how
    the work is split, never the keys, since bucket offsets are counted from
    the data itself.
    """
    label = what or id_col
    bad_null = F.raise_error(F.lit(f"{label}: NULL natural key"))
    bad_dup = F.concat(F.lit(f"{label}: repeated natural key "), F.col(id_col).cast("string"))

    if buckets <= 1:
        w = Window.orderBy(id_col)
        out = df.withColumn("_prev_id", F.lag(id_col).over(w)).withColumn(key_col, F.row_number().over(w).cast("int"))
    else:
        if bounds is None:
            bounds = quantile_bounds(df, id_col, buckets)
        b = df.withColumn("_bucket", _bucket_expr(F.col(id_col), bounds))
        sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
        # One row per bucket: the running total before it is the bucket's offset.
        offsets = sizes.select(
            "_bucket",
            (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
            .alias("_offset"))
        w = Window.partitionBy("_bucket").orderBy(id_col)
        out = (b.withColumn("_prev_id", F.lag(id_col).over(w))
               .withColumn("_pos", F.row_number().over(w))
               .join(F.broadcast(offsets), "_bucket")
               .withColumn(key_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("int"))
               .drop("_bucket", "_pos", "_offset"))
    checked = F.when(F.col(id_col).isNull(), bad_null) \
        .when(F.col("_prev_id") == F.col(id_col), F.raise_error(bad_dup)) \
        .otherwise(F.col(key_col))
    return out.withColumn(key_col, checked.cast("int")).drop("_prev_id")


def frequent_keys(df: DataFrame, col: str, min_share: float = 0.02, fraction: float = 0.01,
                  seed: int = 17) -> list:
    """Keys of ``col`` that hold at least ``min_share`` of the rows, estimated on a sample.

    At most ``1 / min_share`` keys come back, so the list is bounded whatever
    the data size. The sample is aggregated map-side; only the few candidate
    keys reach the driver.
    """
    return frequent_keys_of({"k": (df, col)}, min_share, fraction, seed)["k"]


def frequent_keys_of(sources: dict[str, tuple[DataFrame, str]], min_share: float = 0.02, fraction: float = 0.01,
                     seed: int = 17, all_values: dict[str, tuple[DataFrame, str]] | None = None) -> dict[str, list]:
    """:func:`frequent_keys` of several (frame, column) sources, computed in one Spark job.

    ``all_values`` names sources of fixed, small size whose every distinct
    value is wanted (such as the addresses of the stores); they ride in the
    same job.
    """
    parts = []
    for name, (df, col) in sources.items():
        s = df.select(F.col(col).cast("bigint").alias("_k")).where(F.col("_k").isNotNull()) \
            .sample(fraction=fraction, seed=seed)
        counts = s.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
        total = s.agg(F.count(F.lit(1)).alias("_t"))
        hot = counts.crossJoin(total).where(F.col("_n") >= F.greatest(F.col("_t") * min_share, F.lit(2)))
        parts.append(hot.select(F.lit(name).alias("_src"), "_k", "_n"))
    for name, (df, col) in (all_values or {}).items():
        vals = df.select(F.col(col).cast("bigint").alias("_k")).where(F.col("_k").isNotNull()).distinct()
        parts.append(vals.select(F.lit(name).alias("_src"), "_k", F.lit(0).cast("bigint").alias("_n")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    out: dict[str, list] = {name: [] for name in list(sources) + list(all_values or {})}
    for r in allp.orderBy(F.desc("_n"), "_k").collect():
        if r["_src"] not in sources or len(out[r["_src"]]) < int(1 / min_share):
            out[r["_src"]].append(r["_k"])
    return out


def lookup_hot_first(fact: DataFrame, fk: str, dim: DataFrame, dim_id: str, dim_cols: dict[str, str],
                     hot_dim: DataFrame) -> DataFrame:
    """:func:`lookup` where the dimension rows of the hot keys are known and few.

    ``hot_dim`` holds those rows (for example the addresses of a fixed set of
    stores). They are broadcast and matched first; the rows they resolve go
    on to the keyed join with a NULL key, so the salting of NULL keys spreads
    them instead of sending every row of a hot key to one task.
    """
    hot = hot_dim.select(F.col(dim_id).alias("_hf_id"), *[F.col(s).alias("_hf_" + t) for s, t in dim_cols.items()])
    first = fact.join(F.broadcast(hot), F.col(fk) == F.col("_hf_id"), "left")
    rest = first.withColumn("_hf_fk", F.when(F.col("_hf_id").isNull(), F.col(fk)))
    joined = lookup(rest, "_hf_fk", dim, dim_id, {s: "_hr_" + t for s, t in dim_cols.items()})
    out = joined
    for t in dim_cols.values():
        out = out.withColumn(t, F.coalesce(F.col("_hf_" + t), F.col("_hr_" + t)))
    return out.drop("_hf_id", "_hf_fk", *["_hf_" + t for t in dim_cols.values()],
                    *["_hr_" + t for t in dim_cols.values()])


def lookup(fact: DataFrame, fk: str, dim: DataFrame, dim_id: str, dim_cols: dict[str, str],
           small: bool = False, hot_keys: list | None = None,
           hot_salts: int = 32) -> DataFrame:
    """Left-join ``dim`` on ``fact.fk = dim.dim_id`` and add ``dim_cols`` (name -> output name).

    No match gives NULL. The dimension must hold each id once (dimensions
    built by :func:`surrogate_key` do). ``small`` broadcasts a dimension of
    fixed size. Otherwise the join is by key, with two guards against skew:

    * rows whose key is NULL cannot match, so each gets a shuffle key of its
      own instead of piling into the partition that hashes NULL;
    * rows of a ``hot_keys`` value (a bounded list, such as the output of
      :func:`frequent_keys`) are spread over ``hot_salts`` sub-keys, and only
      the dimension rows of those few keys are copied once per sub-key.

    Any remaining skew is split by adaptive execution.
    """
    right = dim.select(F.col(dim_id).alias("_lk_id"), *[F.col(s).alias(t) for s, t in dim_cols.items()])
    if small:
        return fact.join(F.broadcast(right), fact[fk] == right["_lk_id"], "left").drop("_lk_id")
    salted = fact.withColumn("_lk_key", F.coalesce(F.col(fk), F.xxhash64(F.col(fact.columns[0])))) \
        .withColumn("_lk_null", F.col(fk).isNull())
    right = right.withColumn("_lk_rnull", F.lit(False))
    cond = (F.col("_lk_key") == F.col("_lk_id")) & (F.col("_lk_null") == F.col("_lk_rnull"))
    if hot_keys:
        hot = F.coalesce(F.col(fk).isin(*hot_keys), F.lit(False))
        salted = salted.withColumn(
            "_lk_salt", F.when(hot, F.pmod(F.xxhash64(F.col(fact.columns[0]), F.lit(1)), F.lit(hot_salts)))
            .otherwise(F.lit(0)))
        copies = right.where(F.col("_lk_id").isin(*hot_keys)) \
            .withColumn("_lk_rsalt", F.explode(F.sequence(F.lit(1), F.lit(hot_salts - 1))))
        right = right.withColumn("_lk_rsalt", F.lit(0).cast("bigint")).unionByName(
            copies.withColumn("_lk_rsalt", F.col("_lk_rsalt").cast("bigint")))
        cond = cond & (F.col("_lk_salt") == F.col("_lk_rsalt"))
    joined = salted.join(right, cond, "left")
    return joined.drop("_lk_id", "_lk_key", "_lk_null", "_lk_rnull", "_lk_salt", "_lk_rsalt")
