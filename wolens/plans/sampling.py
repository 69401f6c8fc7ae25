"""Sampling and fault-injection jobs over the work-order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wolens.operators import assets, cleaning, faults, sampling
from wolens.session import ensure_checkpoint_dir
from wolens.sources.tables import asset_register, work_order_rows

SEED = 42


def _clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean table, checkpointed: fault injection reads it several times."""
    ensure_checkpoint_dir(spark)
    return cleaning.clean_work_orders(work_order_rows(spark, root)).checkpoint(eager=True)


def sample_exact(spark: SparkSession, root: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly n distinct raw rows, uniformly, reproducibly."""
    return sampling.sample_exact(work_order_rows(spark, root), n, seed)


def shuffle_rows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A reproducible uniform permutation of the raw rows: row_id and its new position."""
    return sampling.shuffle_rows(work_order_rows(spark, root).select("row_id"), seed)


def weighted_sample(spark: SparkSession, root: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """n draws of registered assets with replacement, in proportion to their failure weight."""
    weighted = assets.asset_failure_weight(asset_register(spark, root))
    return sampling.weighted_sample(weighted, "asset_id", "failure_weight", n, seed)


def inject_nulls(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The clean table with a fixed share of condition, service-day and cost cells nulled."""
    return faults.inject_nulls(_clean(spark, root), seed=seed)


def inject_format_noise(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The clean table with a fixed share of asset-type and priority labels spoiled in case or padding."""
    return faults.inject_format_noise(_clean(spark, root), seed=seed)


def inject_outliers(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The clean table with a fixed share of ages, hours and costs made impossible."""
    return faults.inject_outliers(_clean(spark, root), seed=seed)


def inject_duplicates(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The clean table plus exact copies of a fixed share of its rows."""
    return faults.inject_duplicates(_clean(spark, root), seed=seed)


def perturb_labels(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The clean table's priorities with a fixed share moved to another level."""
    return faults.perturb_labels(_clean(spark, root), seed=seed).select("row_id", "priority")


def inject_quality_issues(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The clean table damaged in known amounts, duplicated in part and shuffled."""
    return faults.inject_quality_issues(_clean(spark, root), seed=seed)
