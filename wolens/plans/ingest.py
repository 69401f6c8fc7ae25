"""Ingest jobs: landed export lines to typed rows, the processed layer, CSV round trips,
build-once tables and key-preserving upserts.

Jobs that write take their target folder as an argument; the ``(spark, root)`` forms write
under a fresh folder of the session's shared checkpoint area.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.operators import cleaning, profiling
from wolens.plans import feed_sql
from wolens.plans.sqlparts import ASSET_TYPE_STD, PRIORITY_STD, ROW_COLS, isnan_sql, nan_null_sql
from wolens.schema import WORK_ORDER_COLUMNS, WORK_ORDER_ROW_SCHEMA
from wolens.session import new_work_area
from wolens.sources import csv_io, feed, versioned
from wolens.sources.stored import write_once
from wolens.sources.tables import work_order_feed, work_order_repairs, work_order_rows

FEED_ORDER = ("landed_at", "file_name", "line_no")

# Reference SQL of the feed jobs lives in wolens.plans.feed_sql.
CSV_READ_TYPED_SQL = feed_sql.CSV_READ_TYPED_SQL
FEED_QUARANTINE_SQL = feed_sql.FEED_QUARANTINE_SQL
FEED_FILE_AUDIT_SQL = feed_sql.FEED_FILE_AUDIT_SQL
RAW_TO_PROCESSED_SQL = feed_sql.RAW_TO_PROCESSED_SQL
FEED_REPLAY_QUARANTINE_SQL = feed_sql.FEED_REPLAY_QUARANTINE_SQL


def csv_read_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed data line split and typed by the declared schema, with its validity."""
    parsed = feed.parse_lines(work_order_feed(spark, root))
    return parsed.select("file_name", "line_no", "landed_at", "is_valid", *WORK_ORDER_COLUMNS)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that fail the declared schema, for repair and replay."""
    return feed.quarantine(work_order_feed(spark, root))


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: deliveries, first landing, header check, data lines and bad lines."""
    return feed.file_audit(work_order_feed(spark, root))


def ingest_feed(landed: DataFrame, target: str) -> DataFrame:
    """Parse landed export lines into the processed work-order table under ``target``.

    Each run publishes a new version (see :mod:`wolens.sources.versioned`) of four tables,
    which replaces the previous run's for readers without deleting anything: ``parsed`` (typed
    data lines of each file's first landing, the staging layer every later step reads),
    ``quarantine`` (bad lines with their text), ``processed`` (good lines ordered by landing,
    file and line, cleaned like the loaded table, one row per work order, with the file and
    line of the kept row) and ``quality`` (quality snapshots of the parsed rows and of the
    result). Returns the stored processed table.
    """
    spark = landed.sparkSession
    versioned.write_new_version(feed.parse_lines(feed.earliest_deliveries(landed)), f"{target}/parsed")
    parsed = versioned.read_current(spark, f"{target}/parsed")
    versioned.write_new_version(
        parsed.where(~F.col("is_valid")).select("file_name", "line_no", "landed_at", "line"), f"{target}/quarantine"
    )
    good = parsed.where(F.col("is_valid")).select("file_name", "line_no", "landed_at", *WORK_ORDER_COLUMNS)
    processed = cleaning.clean_work_orders(good, order_by=FEED_ORDER).select(*WORK_ORDER_COLUMNS, "file_name", "line_no")
    versioned.write_new_version(processed, f"{target}/processed")
    stored = versioned.read_current(spark, f"{target}/processed")
    quality = profiling.quality_snapshot(good).withColumn("stage", F.lit("parsed")).unionByName(
        profiling.quality_snapshot(stored).withColumn("stage", F.lit("processed"))
    )
    versioned.write_new_version(quality.select("stage", "metric", "value"), f"{target}/quality")
    return stored


def raw_to_processed(spark: SparkSession, root: str) -> DataFrame:
    """Landed export files to the processed work-order table (see :func:`ingest_feed`)."""
    return ingest_feed(work_order_feed(spark, root), new_work_area(spark, "raw_to_processed"))


def replay_repairs(repairs: DataFrame, target: str) -> DataFrame:
    """Bring repaired lines into the processed table that :func:`ingest_feed` keeps under ``target``.

    A repair applies if its line is bad and its own text is good; of several, the one that landed first.
    It counts from its own landing, so it never displaces a work order that landed before it. The tables
    are worked out from the parsed feed and all repairs given, never from an earlier replay, so it doesn't matter
    when or how often this runs. Publishes new versions of ``processed``, now with ``landed_at`` and whether the
    row was ``replayed``, and of ``quarantine``, where the lines without a good repair stay. Returns the stored table.
    """
    spark = repairs.sparkSession
    parsed = versioned.read_current(spark, f"{target}/parsed")
    if parsed is None:
        raise ValueError(f"no ingested feed under {target}")
    line = ["file_name", "line_no"]
    bad = parsed.where(~F.col("is_valid"))
    # Few repairs name one line, so ranking them needs no care for hot keys.
    good_repairs = feed.parse_lines(repairs).where("is_valid").join(bad.select(*line), line, "left_semi")
    applied = write_once(cleaning.dedup_keep_first(good_repairs.withColumn("line_key", F.struct(*line)), "line_key", ("landed_at",)), "applied-repairs")

    columns = [*line, "landed_at", *WORK_ORDER_COLUMNS]
    landed = parsed.where("is_valid").select(*columns, F.lit(False).alias("replayed"))
    together = landed.unionByName(applied.select(*columns, F.lit(True).alias("replayed")))
    processed = cleaning.clean_work_orders(together, order_by=FEED_ORDER)
    versioned.write_new_version(processed.select(*WORK_ORDER_COLUMNS, *line, "landed_at", "replayed"), f"{target}/processed")
    open_lines = bad.join(applied.select(*line), line, "left_anti").select(*line, "landed_at", "line")
    versioned.write_new_version(open_lines, f"{target}/quarantine")
    return versioned.read_current(spark, f"{target}/processed")


def feed_replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed export files to the processed table, then their bad lines again as repaired by hand."""
    target = new_work_area(spark, "feed_replay_quarantine")
    ingest_feed(work_order_feed(spark, root), target)
    return replay_repairs(work_order_repairs(spark, root), target)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headed CSV folder at ``path`` and read it back with the same schema."""
    csv_io.csv_write(df, path)
    return csv_io.csv_read(df.sparkSession, path, df.schema)


def csv_write(spark: SparkSession, root: str) -> DataFrame:
    """The raw work-order table written as headed CSV and read back with the declared schema."""
    rows = work_order_rows(spark, root).select(*[F.col(f.name).cast(f.dataType) for f in WORK_ORDER_ROW_SCHEMA.fields])
    return csv_round_trip(rows, f"{new_work_area(spark, 'csv_write')}/work_orders")


CSV_WRITE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}"
    if f.dataType.simpleString() == "string"
    else c
    for f in WORK_ORDER_ROW_SCHEMA.fields
    for c in [f.name]
) + " FROM work_order_rows"


def materialize_once(spark: SparkSession, target: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build and store a table at ``target`` only when none is stored there; return the stored copy.

    An existing table is never rebuilt or overwritten, even when the input has changed.
    """
    if versioned.current_version(spark, target) is None:
        versioned.write_new_version(build(), target)
    return versioned.read_current(spark, target)


def read_or_materialize(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The clean work-order table, built and stored on first use and read back from then on."""
    target = target or new_work_area(spark, "read_or_materialize")
    return materialize_once(spark, target, lambda: cleaning.clean_work_orders(work_order_rows(spark, root)))


def _clean_sql() -> str:
    from wolens.plans.cleaning import CLEAN_WORK_ORDERS_SQL

    return CLEAN_WORK_ORDERS_SQL


READ_OR_MATERIALIZE_SQL = _clean_sql()


def _key_match(key: str, other: str) -> Column:
    return F.col(key).eqNullSafe(F.col(other))


def stored_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """All rows of a key-preserving store: the union of its published batches."""
    versions = versioned.published_versions(spark, store)
    if not versions:
        return None
    return spark.read.parquet(*[f"{store}/{v}" for v in versions])


def upsert_new_keys(
    batch: DataFrame, store: str, key: str = "work_order_id", order_by: Sequence[str] = ("row_id",)
) -> int:
    """Insert into ``store`` each key of ``batch`` that it does not hold yet (null counts as a key).

    For a new key the batch row that comes first in ``order_by`` is kept; stored rows are never
    changed. Each merge is published as one new immutable batch of inserted rows, so readers
    see the table before or after it, and merging the same batch again publishes an empty one.
    Only the key column of the stored rows is read. Returns the number of inserted rows.
    """
    spark = batch.sparkSession
    first = cleaning.dedup_keep_first(batch, key, order_by)
    current = stored_rows(spark, store)
    if current is not None:
        keys = current.select(F.col(key).alias("__stored_key")).distinct()
        first = first.join(keys, _key_match(key, "__stored_key"), "left_anti")
    version = versioned.write_new_version(first, store)
    return spark.read.schema(first.schema).parquet(f"{store}/{version}").count()


def prepare_without_imputation(df: DataFrame) -> DataFrame:
    """Canonical labels, NaN and impossible values nulled, missing condition 'Unknown'; no medians."""
    out = cleaning.standardize_categories(df)
    out = cleaning.nan_to_null_columns(out)
    out = cleaning.null_out_of_range(out)
    return cleaning.fill_constant(out)


UPSERT_SPLIT = "2025-01-01 00:00:00+00:00"


def processed_layer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the work orders received before 2025 as the processed layer, then merge the rest in
    twice (the second merge is a no-op); returns the merged table."""
    store = new_work_area(spark, "processed_layer_upsert")
    rows = work_order_rows(spark, root)
    split = F.lit(UPSERT_SPLIT).cast("timestamp")
    early = prepare_without_imputation(rows.where(F.col("received_at") < split))
    late = prepare_without_imputation(rows.where(~(F.col("received_at") < split) | F.col("received_at").isNull()))
    upsert_new_keys(early, store)
    upsert_new_keys(late, store)
    upsert_new_keys(late, store)
    return stored_rows(spark, store).select(*WORK_ORDER_ROW_SCHEMA.fieldNames())


def _prepared_sql(source: str) -> str:
    return f"""SELECT row_id, work_order_id, property_id, asset_id, created_date, {ASSET_TYPE_STD} AS asset_type,
    CASE WHEN {isnan_sql('asset_age_years')} OR asset_age_years < 0 OR asset_age_years > 50 THEN NULL ELSE asset_age_years END AS asset_age_years,
    coalesce(asset_condition, 'Unknown') AS asset_condition, asset_criticality, maintenance_type, issue_type, previous_failures_12m,
    {nan_null_sql('days_since_last_service')} AS days_since_last_service, {nan_null_sql('pm_overdue_days')} AS pm_overdue_days,
    occupancy_impact, safety_related,
    CASE WHEN {isnan_sql('estimated_repair_cost')} OR estimated_repair_cost < 0 OR estimated_repair_cost > 25000 THEN NULL ELSE estimated_repair_cost END AS estimated_repair_cost,
    CASE WHEN {isnan_sql('resolution_hours')} OR resolution_hours <= 0 OR resolution_hours > 240 THEN NULL ELSE resolution_hours END AS resolution_hours,
    {PRIORITY_STD} AS priority, received_at
  FROM ({source}) QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) = 1"""


PROCESSED_LAYER_UPSERT_SQL = f"""
WITH early AS ({_prepared_sql("SELECT * FROM work_order_rows WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")}),
late AS ({_prepared_sql("SELECT * FROM work_order_rows WHERE NOT (received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') OR received_at IS NULL")})
SELECT {ROW_COLS} FROM early
UNION ALL
SELECT {ROW_COLS} FROM late WHERE NOT EXISTS (SELECT 1 FROM early WHERE early.work_order_id IS NOT DISTINCT FROM late.work_order_id)
"""
