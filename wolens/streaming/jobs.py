"""Streaming jobs over arriving work-order rows and landed export lines.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a checkpoint
folder, starts the query and returns it; the matching ``read_*`` function returns the
current result from the output folder. The default trigger processes everything available
in micro-batches and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wolens import presets
from wolens.functions import canonical_label
from wolens.operators import profiling
from wolens.sources import feed
from wolens.streaming.ledger import BatchLedger

ARRIVAL_ORDER = ("received_at", "row_id")
_DAY_MICROS = 86_400_000_000


def _start(df: DataFrame, checkpoint: str, process, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the default trigger to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _null_safe_anti(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = seen.select(*[F.col(k).alias(f"__seen_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__seen_{k}")) for k in keys])
    return df.join(renamed, cond, "left_anti")


def utc_day(ts: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS)).cast("int"))


def utc_midnight_micros(day: str | Column, plus_days: int = 0) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(d).cast("long") + F.lit(plus_days)) * F.lit(_DAY_MICROS)


# First arrivals ---------------------------------------------------------------------------

FIRST_SEEN_COLUMNS = ["row_id", "work_order_id", "received_at"]


def _earliest_per_key(stream: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Streaming aggregate kept in the state store: each key's earliest row (by ``order``). In
    update mode only the keys present in a micro-batch are emitted."""
    extra = [c for c in payload if c != key and c not in order]
    return stream.groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in [*order, *extra]])).alias("__first")
    )


def _start_first_rows(stream: DataFrame, output: str, checkpoint: str, key: str, order: Sequence[str], columns: Sequence[str], trigger: dict | None) -> StreamingQuery:
    """Each micro-batch stores the earliest row so far of every key that it touched, new or not."""
    spark = stream.sparkSession

    def process(updates: DataFrame, batch_id: int) -> None:
        BatchLedger(spark, output).write(batch_id, updates.select(*[F.col(key) if c == key else F.col(f"__first.{c}").alias(c) for c in columns]))

    return _start(_earliest_per_key(stream, key, order, columns), checkpoint, process, trigger, mode="update")


def start_first_seen_dedup(
    stream: DataFrame, output: str, checkpoint: str, key: str = "work_order_id", order: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] = FIRST_SEEN_COLUMNS, trigger: dict | None = None,
) -> StreamingQuery:
    """Pass on each key's first row by ``order``; later ones are dropped however late they come.

    Files may land in any order: a row that turns out to be earlier than the one stored takes its
    place in :func:`read_first_seen`. Seen keys live in Spark's checkpointed state store, and
    replayed batches are skipped. ``columns`` must include the ``order`` columns.
    """
    return _start_first_rows(stream, output, checkpoint, key, order, list(columns), trigger)


def read_first_seen(
    spark: SparkSession, output: str, schema: T.StructType, key: str = "work_order_id", order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """The earliest stored row of every key."""
    rest = [c for c in schema.fieldNames() if c != key and c not in order]
    first = BatchLedger(spark, output).read(schema).groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("__first"))
    return first.select(*[F.col(key) if c == key else F.col(f"__first.{c}").alias(c) for c in schema.fieldNames()])


def start_priority_counts(
    stream: DataFrame, output: str, checkpoint: str, key: str = "work_order_id", order: Sequence[str] = ARRIVAL_ORDER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the standardised priority of each work order's first row, for :func:`read_priority_counts`."""
    labelled = stream.withColumn("priority", canonical_label("priority", presets.PRIORITY_LEVELS))
    return _start_first_rows(labelled, output, checkpoint, key, order, [key, *order, "priority"], trigger)


def read_priority_counts(spark: SparkSession, output: str, key: str = "work_order_id") -> DataFrame:
    """Distinct work orders per priority label so far; those without a label are left out."""
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("received_at", T.TimestampType()), T.StructField("row_id", T.LongType()), T.StructField("priority", T.StringType())])
    firsts = read_first_seen(spark, output, schema, key)
    return firsts.where(F.col("priority").isNotNull()).groupBy("priority").agg(F.count("*").alias("work_orders"))


def read_latest_snapshot(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    latest = BatchLedger(spark, output).latest(schema)
    return latest if latest is not None else spark.createDataFrame([], schema)


# State-store aggregates --------------------------------------------------------------------


def _store_updates(spark: SparkSession, output: str):
    """A foreachBatch sink for update-mode aggregates: each batch stores only the keys it
    updated (with their new totals and the batch id), so a batch costs as much as its updates;
    :func:`read_latest_per_key` resolves the newest row of every key."""

    def process(updates: DataFrame, batch_id: int) -> None:
        BatchLedger(spark, output).write(batch_id, updates.withColumn("__batch", F.lit(batch_id).cast("long")))

    return process


def read_latest_per_key(spark: SparkSession, output: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current aggregate: for every key, its row from the newest batch that updated it."""
    stored = T.StructType(list(schema.fields) + [T.StructField("__batch", T.LongType())])
    rows = BatchLedger(spark, output).read(stored)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "__batch").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def start_daily_intake(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Live rows and safety-related rows per creation day; late rows update the day they belong to.

    The per-day totals live in Spark's checkpointed state store (one entry per day).
    """
    agg = stream.groupBy("created_date").agg(
        F.count("*").alias("rows"), F.count_if(F.col("safety_related")).alias("safety_related_rows")
    )
    return _start(agg, checkpoint, _store_updates(stream.sparkSession, output), trigger, mode="update")


def start_late_arrivals(stream: DataFrame, output: str, checkpoint: str, late_days: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Per arrival day (UTC): rows received, rows received ``late_days`` or more days after their
    creation day, and rows received before their creation day."""
    recv = F.unix_micros("received_at")
    agg = stream.groupBy(utc_day("received_at").alias("received_day")).agg(
        F.count("*").alias("rows"),
        F.count_if(recv >= utc_midnight_micros("created_date", late_days)).alias("late_rows"),
        F.count_if(recv < utc_midnight_micros("created_date")).alias("early_rows"),
    )
    return _start(agg, checkpoint, _store_updates(stream.sparkSession, output), trigger, mode="update")


def start_late_drop_counts(
    stream: DataFrame, output: str, checkpoint: str, delay: str = "30 days", trigger: dict | None = None
) -> StreamingQuery:
    """Daily counts by creation day under a watermark on the creation day.

    Rows within ``delay`` of the latest creation day seen always count. Once a later
    micro-batch has moved the watermark past a day, the day's state is evicted and final, and
    rows for it that arrive afterwards are discarded. (A row beyond the delay that arrives in
    the very batch that passes the watermark may still count: Spark's guarantee is one-sided.)
    State holds only the days inside the delay, so it stays bounded on an endless stream."""
    events = stream.withColumn("__event", F.col("created_date").cast("timestamp")).withWatermark("__event", delay)
    agg = events.groupBy("__event").agg(
        F.count("*").alias("rows"), F.count_if(F.col("safety_related")).alias("safety_related_rows")
    )
    agg = agg.select(F.to_date("__event").alias("created_date"), "rows", "safety_related_rows")
    return _start(agg, checkpoint, _store_updates(stream.sparkSession, output), trigger, mode="update")


# Quality monitor ---------------------------------------------------------------------------

_METRICS_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())])


def start_quality_monitor(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the eight quality metrics of all rows consumed so far, one snapshot per micro-batch.

    One state-store aggregate serves every metric: each row contributes an entry for its
    work_order_id, for its asset-type and priority spellings (when not null), and one entry
    for the whole stream that carries the additive counts (rows, missing cells, range
    violations). An entry keeps the times of the first and the last micro-batch that it was in, so
    ids and spellings count as new in their first batch, in whatever order rows land.
    """
    spark = stream.sparkSession
    preds = profiling.audit_predicates()
    missing = sum(
        (
            ((F.col(c).isNull() | F.isnan(c)) if isinstance(stream.schema[c].dataType, T.DoubleType) else F.col(c).isNull()).cast("long")
            for c in profiling.WORK_ORDER_COLUMNS
        ),
        F.lit(0),
    )
    zero = F.lit(0).cast("long")

    def entry(dim: str, value: Column, whole: bool) -> Column:
        def one(c: Column) -> Column:
            return c.cast("long") if whole else zero

        return F.struct(
            F.lit(dim).alias("dim"),
            value.cast("string").alias("value"),
            (F.lit(1).cast("long") if whole else zero).alias("rows"),
            one(missing).alias("missing_values"),
            one(preds["negative_asset_ages"]).alias("negative_asset_ages"),
            one(preds["resolution_hours_over_240"]).alias("resolution_hours_over_240"),
            one(preds["repair_cost_over_25000"]).alias("repair_cost_over_25000"),
        )

    entries = F.filter(
        F.array(
            entry("id", F.col("work_order_id"), False),
            entry("asset_type", F.col("asset_type"), False),
            entry("priority", F.col("priority"), False),
            entry("all", F.lit(""), True),
        ),
        lambda e: (e["dim"].isin("id", "all")) | e["value"].isNotNull(),
    )
    exploded = stream.select(F.current_timestamp().alias("batch_time"), F.explode(entries).alias("e")).select("batch_time", "e.*")
    additive = ["rows", "missing_values", "negative_asset_ages", "resolution_hours_over_240", "repair_cost_over_25000"]
    agg = exploded.groupBy("dim", "value").agg(
        F.min("batch_time").alias("__first"),
        F.max("batch_time").alias("__last"),
        *[F.sum(c).alias(c) for c in additive],
    )

    def process(updates: DataFrame, batch_id: int) -> None:
        snapshots = BatchLedger(spark, f"{output}/metrics")
        if snapshots.has(batch_id):
            return
        # A group touched by this batch has its time as the last; one that began in it, as the first too.
        summary = {
            r["dim"]: r
            for r in updates.groupBy("dim")
            .agg(F.count_if(F.col("__first") == F.col("__last")).alias("new"), *[F.sum(c).alias(c) for c in additive])
            .collect()
        }
        prev = snapshots.latest(_METRICS_SCHEMA, before=batch_id)
        prev_values = {r["metric"]: r["value"] for r in prev.collect()} if prev is not None else {}
        whole = summary.get("all")
        totals = {m: int(whole[m]) if whole is not None else prev_values.get(m, 0) for m in additive}

        def new(dim: str) -> int:
            return int(summary[dim]["new"]) if dim in summary else 0

        distinct_ids = prev_values.get("__distinct_ids", 0) + new("id")
        totals["__distinct_ids"] = distinct_ids
        totals["duplicate_work_order_ids"] = totals["rows"] - distinct_ids
        totals["unique_asset_type_labels"] = prev_values.get("unique_asset_type_labels", 0) + new("asset_type")
        totals["unique_priority_labels"] = prev_values.get("unique_priority_labels", 0) + new("priority")
        rows = [(m, int(totals[m])) for m in [*profiling.QUALITY_METRICS, "__distinct_ids"]]
        snapshots.write(batch_id, spark.createDataFrame(rows, _METRICS_SCHEMA))

    return _start(agg, checkpoint, process, trigger, mode="update")


def read_quality_metrics(spark: SparkSession, output: str) -> DataFrame:
    """The latest published metrics, in the fixed metric order."""
    snap = read_latest_snapshot(spark, f"{output}/metrics", _METRICS_SCHEMA)
    order = F.array_position(F.array(*[F.lit(m) for m in profiling.QUALITY_METRICS]), F.col("metric"))
    return snap.where(F.col("metric").isin(profiling.QUALITY_METRICS)).orderBy(order)


# Incremental feed ingest -------------------------------------------------------------------

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
_LANDING_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())])
_NAMED_FILES = 1000


def start_feed_ingest(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse export files as they land, each file name once (its first landing).

    Per micro-batch: lines of file names never seen before (at their earliest landing in the
    batch), or continuing the landing already chosen for a name, are deduplicated, split and
    typed. Earlier lines are read only for names that continue. Good lines are appended to ``output/rows``, bad ones (with their text) to
    ``output/quarantine``, and new landings to ``output/landings``.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        landings = BatchLedger(spark, f"{output}/landings")
        rows_ledger = BatchLedger(spark, f"{output}/rows")
        quarantine = BatchLedger(spark, f"{output}/quarantine")
        if rows_ledger.has(batch_id) and quarantine.has(batch_id) and landings.has(batch_id):
            return
        known = landings.read(_LANDING_SCHEMA, before=batch_id).withColumnRenamed("landed_at", "__known")
        first = batch.groupBy("file_name").agg(F.min("landed_at").alias("__first"))
        chosen = first.join(known, "file_name", "left").select(
            "file_name", F.coalesce("__known", "__first").alias("__landing"), F.col("__known").isNull().alias("__new")
        )
        lines = batch.join(chosen, (batch["file_name"] == chosen["file_name"]) & (batch["landed_at"] == chosen["__landing"]), "left_semi")
        lines = lines.dropDuplicates(["file_name", "landed_at", "line_no"])
        # Only files that began in an earlier batch can have lines there.
        continued = [r["file_name"] for r in chosen.where(~F.col("__new")).select("file_name").limit(_NAMED_FILES + 1).collect()]
        if continued:
            done = rows_ledger.read(_row_schema(), before=batch_id).select("file_name", "line_no").unionByName(
                quarantine.read(_quarantine_schema(), before=batch_id).select("file_name", "line_no")
            )
            if len(continued) <= _NAMED_FILES:  # the scan skips all stored blocks without these names
                done = done.where(F.col("file_name").isin(continued))
            lines = _null_safe_anti(lines, done, ["file_name", "line_no"])
        parsed = feed.parse_lines(lines)
        rows_ledger.write(batch_id, parsed.where(F.col("is_valid")).select(*_row_schema().fieldNames()))
        quarantine.write(batch_id, parsed.where(~F.col("is_valid")).select(*_quarantine_schema().fieldNames()))
        landings.write(batch_id, chosen.where("__new").select("file_name", F.col("__landing").alias("landed_at")))

    return _start(stream, checkpoint, process, trigger)


def _row_schema() -> T.StructType:
    from wolens.schema import EXPORT_SCHEMA

    return T.StructType(
        [FEED_LINE_SCHEMA["file_name"], FEED_LINE_SCHEMA["line_no"], FEED_LINE_SCHEMA["landed_at"], *EXPORT_SCHEMA.fields]
    )


def _quarantine_schema() -> T.StructType:
    return T.StructType([FEED_LINE_SCHEMA["file_name"], FEED_LINE_SCHEMA["line_no"], FEED_LINE_SCHEMA["landed_at"], FEED_LINE_SCHEMA["line"]])


def read_feed_rows(spark: SparkSession, output: str) -> DataFrame:
    return BatchLedger(spark, f"{output}/rows").read(_row_schema())


def read_feed_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return BatchLedger(spark, f"{output}/quarantine").read(_quarantine_schema())

