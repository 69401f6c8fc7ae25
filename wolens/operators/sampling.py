"""Reproducible sampling: exact-size picks, permutations and weighted draws with replacement.

Randomness comes from per-row hash uniforms (seed, purpose tag, row key), so results depend
only on the seed and the data. Exact quotas never sort the whole table: a histogram of the
uniforms (one row per bucket) locates the bucket holding the q-th smallest value, only that
bucket's rows are ranked, and the resulting cut-off is applied as a constant filter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wolens.functions import uniform
from wolens.operators.sequence import number_by_uniform, sequential_rank


def histogram_buckets(n_rows: int) -> int:
    """Bucket count so the boundary bucket holds about a thousand rows (between 2^10 and 2^22)."""
    b = 1024
    while b < (1 << 22) and b * 1000 < n_rows:
        b *= 2
    return b


def pick_cutoffs(df: DataFrame, key: str, quotas: Mapping[str, tuple[Column, int]], n_rows: int) -> dict[str, tuple[float, object] | None]:
    """For each tag, the q-th smallest ``(u, key)`` pair; rows at or below it are the q picked.

    ``quotas`` maps a tag to (uniform column, q). Returns None for a tag with q <= 0 and the
    largest pair when q exceeds the rows.
    """
    active = {t: (u, q) for t, (u, q) in quotas.items() if q > 0}
    out: dict[str, tuple[float, object] | None] = {t: None for t in quotas}
    if not active:
        return out
    buckets = histogram_buckets(n_rows)
    long = df.select(
        F.col(key).alias("__key"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("tag"), u.alias("u")) for t, (u, _) in active.items()])).alias("__p"),
    ).select("__key", "__p.tag", "__p.u")
    long = long.where(F.col("u").isNotNull()).withColumn("bucket", F.floor(F.col("u") * F.lit(float(buckets))).cast("long"))
    quota = F.create_map(*[x for t, (_, q) in active.items() for x in (F.lit(t), F.lit(int(q)))])
    hist = long.groupBy("tag", "bucket").agg(F.count("*").alias("n"))
    cum = hist.withColumn("cum", F.sum("n").over(Window.partitionBy("tag").orderBy("bucket")))
    q = F.least(F.col("q_all"), F.col("total"))
    boundary = (
        cum.withColumn("total", F.sum("n").over(Window.partitionBy("tag")))
        .withColumn("q_all", quota[F.col("tag")])
        .where((F.col("cum") - F.col("n") < q) & (F.col("cum") >= q))
        .select("tag", "bucket", (q - (F.col("cum") - F.col("n"))).alias("r"))
    )
    ranked = long.join(F.broadcast(boundary), ["tag", "bucket"]).withColumn(
        "rn", F.row_number().over(Window.partitionBy("tag").orderBy("u", "__key"))
    )
    for row in ranked.where(F.col("rn") == F.col("r")).select("tag", "u", "__key").collect():
        out[row["tag"]] = (row["u"], row["__key"])
    return out


def picked(u: Column, key: str, cutoff: tuple[float, object] | None) -> Column:
    """Whether a row's (u, key) is at or below the cut-off (false when nothing is picked)."""
    if cutoff is None:
        return F.lit(False)
    cu, ck = cutoff
    return (u < F.lit(cu)) | ((u == F.lit(cu)) & (F.col(key) <= F.lit(ck)))


def sample_exact(df: DataFrame, n: int, seed: int, key: str = "row_id") -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely; columns unchanged."""
    rows = df.count()
    u = uniform(seed, "sample", key)
    cut = pick_cutoffs(df, key, {"sample": (u, min(n, rows))}, rows)["sample"]
    return df.where(picked(u, key, cut))


def shuffle_rows(df: DataFrame, seed: int, key: str = "row_id", out: str = "position") -> DataFrame:
    """A uniformly random, reproducible permutation: positions 1 to N, each used once."""
    return number_by_uniform(df.withColumn("__u", uniform(seed, "shuffle", key)), "__u", key, out).drop("__u")


def weighted_sample(items: DataFrame, key: str, weight: str, n: int, seed: int, block: int = 4096) -> DataFrame:
    """``n`` independent draws with replacement, each item drawn with probability weight / total.

    Items get cumulative-weight intervals in key order (blocks of ``block`` items summed in a
    fixed order, so the intervals do not depend on partitioning). Each draw is a uniform point
    on [0, total); draws find their item by an equi-join on a grid of equal-width cells over
    the intervals, then the item with the largest start at or below the point.
    """
    spark = items.sparkSession
    w = items.where(F.col(weight).isNotNull() & (F.col(weight) > 0)).select(key, weight)
    ranked = sequential_rank(w, [key], out="__rank").withColumn("__block", F.floor((F.col("__rank") - 1) / block))
    in_block = Window.partitionBy("__block").orderBy("__rank")
    ranked = ranked.withColumn(
        "__before", F.coalesce(F.sum(weight).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ).withColumn("__upto", F.sum(weight).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = ranked.groupBy("__block").agg(F.max("__upto").alias("__block_total"))
    blocks = blocks.withColumn(
        "__offset",
        F.coalesce(F.sum("__block_total").over(Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    ).withColumn("__end", F.col("__offset") + F.col("__block_total"))
    total = blocks.agg(F.max("__end")).scalar()
    cells = F.greatest(ranked.agg(F.count("*")).scalar(), F.lit(1)).cast("double")
    width = total / cells
    intervals = ranked.join(blocks.select("__block", "__offset"), "__block").select(
        key, (F.col("__offset") + F.col("__before")).alias("__start"), F.col(weight)
    )
    spans = intervals.withColumn(
        "cell",
        F.explode(
            F.sequence(
                F.floor(F.col("__start") / width).cast("long"),
                F.floor((F.col("__start") + F.col(weight)) / width).cast("long"),
            )
        ),
    )
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    draws = draws.withColumn("__t", uniform(seed, "draw", "draw") * total).withColumn("cell", F.floor(F.col("__t") / width).cast("long"))
    matched = draws.join(spans, "cell").where(F.col("__start") <= F.col("__t"))
    return matched.groupBy("draw").agg(F.max_by(key, "__start").alias(key)).select("draw", key)
