"""Asset and property histories over time: failures, bursts, survival, backlog and intake.

Each job first counts work orders per asset or property and day. A catch-all asset with a third of all
rows then has one row for each day, like any other, so the windows over an asset's or a
property's days stay small, however many work orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import canonical_label

CORRECTIVE, PREVENTIVE = "Corrective", "Preventive"


def _of_kind(kind: str) -> Column:
    return F.col("maintenance_type") == F.lit(kind)


def history_features(rows: DataFrame, window_days: int = 365) -> DataFrame:
    """Each work order with what earlier days tell about its asset.

    ``failures_12m`` counts the asset's corrective work orders created in the ``window_days`` days before;
    ``days_since_preventive`` is the time since its latest preventive one, null without any. Work orders of the same
    day or later have no effect, so both can be used to predict anything known after intake.
    """
    daily = rows.groupBy("asset_id", "created_date").agg(
        F.count_if(_of_kind(CORRECTIVE)).alias("failures"), F.max(F.when(_of_kind(PREVENTIVE), F.col("created_date"))).alias("preventive")
    )
    earlier = Window.partitionBy("asset_id").orderBy(F.unix_date("created_date"))
    features = daily.select(
        "asset_id",
        "created_date",
        F.coalesce(F.sum("failures").over(earlier.rangeBetween(-window_days, -1)), F.lit(0)).alias("failures_12m"),
        F.datediff("created_date", F.max("preventive").over(earlier.rangeBetween(Window.unboundedPreceding, -1))).cast("bigint").alias("days_since_preventive"),
    )
    return rows.join(features, ["asset_id", "created_date"])


def failure_bursts(rows: DataFrame, max_gap_days: int = 30, min_work_orders: int = 3) -> DataFrame:
    """Periods in which an asset's corrective work orders follow each other within ``max_gap_days``."""
    daily = rows.where(_of_kind(CORRECTIVE)).groupBy("asset_id", "created_date").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("asset_id").orderBy("created_date")
    opens = F.datediff("created_date", F.lag("created_date").over(in_order)) > max_gap_days
    numbered = daily.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("burst", F.sum("opens").over(in_order))
    bursts = numbered.groupBy("asset_id", "burst").agg(
        F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created"), F.sum("n").alias("work_orders")
    )
    return bursts.where(F.col("work_orders") >= min_work_orders).drop("burst")


def failure_survival(rows: DataFrame, assets: DataFrame) -> DataFrame:
    """How long assets of each type run from one failure to the next (a Kaplan-Meier estimate).

    An asset fails on each day with a corrective work order. Each failure day starts a spell that ends at the
    next one, or is cut off at the latest day of ``rows``. Per type and length at which a spell ended: the spells
    that lasted so long (``at_risk``), those that ended then, and the share estimated to outlast it.
    """
    last_day = rows.agg(F.max("created_date")).scalar()
    days = rows.where(_of_kind(CORRECTIVE)).select("asset_id", "created_date").distinct()
    following = F.lead("created_date").over(Window.partitionBy("asset_id").orderBy("created_date"))
    spells = days.withColumn("next", following).select(
        "asset_id", F.datediff(F.coalesce("next", last_day), "created_date").cast("bigint").alias("days"), F.col("next").isNotNull().alias("failed")
    )
    kinds = assets.select("asset_id", canonical_label("asset_type", presets.ASSET_TYPES).alias("asset_type"))
    lengths = spells.join(kinds, "asset_id").groupBy("asset_type", "days").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))
    longest_first = Window.partitionBy("asset_type").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(longest_first)).where("failures > 0")
    so_far = Window.partitionBy("asset_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("asset_type", "days", "at_risk", "failures", F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far).alias("survival"))


def peak_backlog(clean: DataFrame) -> DataFrame:
    """The most work orders open at once at each property, and the first date with so many.

    A work order is open from the start of its day for ``resolution_hours``. The number of open ones only grows at
    midnight, so it is enough to know how many are open then: those created up to that day, less those that
    ended by its start.
    """
    known = clean.where(F.col("resolution_hours").isNotNull())
    closed = F.date_add("created_date", F.ceil(F.col("resolution_hours") / 24).cast("int"))
    changes = F.explode(F.array(F.struct(F.col("created_date").alias("day"), F.lit(1).alias("change")), F.struct(closed.alias("day"), F.lit(-1).alias("change"))))
    daily = known.select("property_id", changes.alias("c")).groupBy("property_id", "c.day").agg(F.sum("c.change").alias("change"))
    open_then = F.sum("change").over(Window.partitionBy("property_id").orderBy("day"))
    peak = F.max(F.struct(F.col("open"), -F.unix_date("day"), "day"))
    return daily.withColumn("open", open_then).groupBy("property_id").agg(peak.alias("peak")).select("property_id", F.col("peak.open").alias("peak_open"), F.col("peak.day").alias("peak_date"))


def _median(values: Column) -> Column:
    """Median of an array of numbers, the mean of the two middle ones if their number is even."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))) / 2


def unusual_days(rows: DataFrame, factor: float = 4.0) -> DataFrame:
    """Days on which a property raised far more or fewer work orders than it usually does on that weekday.

    Every day between the first and the last of ``rows`` counts, without work orders too. ``usual`` is the median of
    the weekday's days, ``spread`` the median distance from it. A day is unusual if it is further off than ``factor``
    times the spread, or than ``factor`` where the spread is below one.
    """
    daily = rows.groupBy("property_id", "created_date").agg(F.count("*").alias("n"))
    first, last = (F.lit(day).cast("date") for day in rows.agg(F.min("created_date"), F.max("created_date")).first())
    # A weekday without any work order has a median and a spread of zero, so nothing is unusual then.
    weekdays = daily.groupBy("property_id", F.weekday("created_date").alias("weekday")).agg(F.map_from_entries(F.collect_list(F.struct("created_date", "n"))).alias("counts"))
    start = F.date_add(first, F.pmod(F.col("weekday") - F.weekday(first), F.lit(7)))
    days = F.transform(F.sequence(start, last, F.expr("interval 7 days")), lambda d: F.struct(d.alias("day"), F.coalesce(F.element_at("counts", d), F.lit(0)).alias("n")))
    weekdays = weekdays.select("property_id", days.alias("days"))
    weekdays = weekdays.withColumn("usual", _median(F.col("days.n")))
    weekdays = weekdays.withColumn("spread", _median(F.transform("days.n", lambda n: F.abs(n - F.col("usual")))))
    odd = F.filter("days", lambda d: F.abs(d["n"] - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0)))
    return weekdays.select("property_id", "usual", "spread", F.explode(odd).alias("d")).select(
        "property_id", F.col("d.day").alias("created_date"), F.col("d.n").alias("work_orders"), "usual", "spread"
    )
