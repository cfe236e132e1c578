"""Per-point rainfall metrics and soil water balance from the deduplicated hourly history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from weatherframe.catalog import WET_HOUR_THRESHOLD_MM
from weatherframe.functions import clock
from weatherframe.functions.numbers import clamp, round_to_precision
from weatherframe.operators.frames import named_struct
from weatherframe.operators.history import (
    VERSION_ORDER,
    local_date,
    deduplicate_within_buckets,
)
from weatherframe.operators.keyed import top_per_key
from weatherframe.operators.timeline import Recurrence, with_bounded_window, find_runs


def _select_hourly_rain(readings: DataFrame, *extra_columns: str) -> DataFrame:
    hour = clock.to_epoch_hour(col("local_ts")).alias("hour")
    return readings.select("point_id", hour, "precipitation", *extra_columns)


def rolling_totals(
    versions: DataFrame, window_hours: Sequence[int] = (24, 72)
) -> DataFrame:
    """Compute each reading's rainfall total and non-null count over trailing time-based windows.

    Versions of a reading are deduplicated in the same shuffle that partitions rows for the window.
    """

    def add_totals(df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {}
        for hours in window_hours:
            trailing_window = window.rangeBetween(1 - hours, 0)
            columns[f"rain_{hours}h"] = round_to_precision(
                F.sum("precipitation").over(trailing_window)
            )
            columns[f"n_{hours}h"] = (
                count("precipitation").over(trailing_window).cast("int")
            )
        return deduplicate_within_buckets(df, window, "hour").withColumns(columns)

    hourly = _select_hourly_rain(versions, *VERSION_ORDER)
    totals = with_bounded_window(
        hourly, ["point_id"], "hour", add_totals, max(window_hours) - 1
    )
    return totals.select(
        "point_id",
        clock.from_epoch_hour(col("hour")).alias("local_ts"),
        *(f"{metric}_{hours}h" for hours in window_hours for metric in ("rain", "n")),
    )


def find_wet_spells(readings: DataFrame, max_step_hours: int = 3) -> DataFrame:
    """Sessionize wet hours at most ``max_step_hours`` apart into one row per point and spell."""
    rain = col("precipitation")
    aggregates = {
        "n_wet_hours": (F.sum, lit(1)),
        "total_mm": (F.sum, rain),
        "peak": (F.max, named_struct(mm=rain, earliness=-col("hour"))),
    }
    wet_hours = _select_hourly_rain(readings).filter(rain >= WET_HOUR_THRESHOLD_MM)
    return find_runs(
        wet_hours, ["point_id"], "hour", aggregates, max_step_hours
    ).select(
        "point_id",
        clock.from_epoch_hour(col("first")).alias("first_ts"),
        clock.from_epoch_hour(col("last")).alias("last_ts"),
        col("n_wet_hours").cast("int"),
        "total_mm",
        col("peak.mm").alias("peak_mm"),
        clock.from_epoch_hour(-col("peak.earliness")).alias("peak_ts"),
    )


def wettest_points(readings: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` points by rainfall per province and day, breaking ties by lowest ID."""
    totals = (
        readings.filter(col("province").isNotNull() & (col("precipitation") != 0))
        .groupBy("province", local_date(), "point_id")
        .agg(round_to_precision(F.sum("precipitation")).alias("total_mm"))
        .filter(col("total_mm") > 0)
    )
    group_keys = ["province", "local_date"]
    ranked = top_per_key(totals, group_keys, [desc("total_mm"), "point_id"], n, "place")
    return ranked.select(*group_keys, "place", "point_id", "total_mm")


def _apply_storage_step(store: Column, stretch: Column) -> Column:
    """Return the soil water storage after applying the step ``stretch`` to ``store``.

    Any sequence of hourly changes reduces to one step: add ``net``, then clamp between the results
    of starting from empty storage (``from_empty``) and from full storage (``from_full``).
    """
    return clamp(store + stretch["net"], stretch["from_empty"], stretch["from_full"])


def _compose_storage_steps(earlier: Column, later: Column) -> Column:
    return named_struct(
        net=earlier["net"] + later["net"],
        from_empty=_apply_storage_step(earlier["from_empty"], later),
        from_full=_apply_storage_step(earlier["from_full"], later),
    )


def compute_soil_water(
    readings: DataFrame, initial_mm: float = 20, capacity_mm: float = 40
) -> DataFrame:
    """Compute end-of-day soil water storage and daily runoff and deficit for each point.

    Uses a bucket model in which each hour adds precipitation minus evapotranspiration to storage.
    Any excess above ``capacity_mm`` is runoff, and any shortfall below zero is deficit.
    """
    zero = lit(0.0)
    capacity = lit(float(capacity_mm))
    net_change = zeroifnull("precipitation") - zeroifnull("et0_fao_evapotranspiration")
    sorted_changes = sort_array(
        collect_list(struct("local_ts", net_change.alias("net")))
    )
    day = clock.to_epoch_day(col("local_ts")).alias("day")
    daily_changes = readings.groupBy("point_id", day).agg(
        sorted_changes["net"].alias("changes")
    )

    def to_step(change: Column) -> Column:
        return named_struct(net=change, from_empty=zero, from_full=capacity)

    def update_balance(state: Column, change: Column) -> Column:
        level = state["store_mm"] + change
        return named_struct(
            store_mm=clamp(level, zero, capacity),
            runoff_mm=state["runoff_mm"] + greatest(level - capacity, zero),
            deficit_mm=state["deficit_mm"] + greatest(-level, zero),
        )

    daily_step = aggregate(
        transform("changes", to_step), to_step(zero), _compose_storage_steps
    )
    recurrence = Recurrence(
        float(initial_mm), _apply_storage_step, _compose_storage_steps
    )
    day_starts = recurrence.with_state_before(
        daily_changes, ["point_id"], "day", daily_step, "morning_mm"
    )
    initial_state = named_struct(
        store_mm=col("morning_mm"), runoff_mm=zero, deficit_mm=zero
    )
    metrics = ("store_mm", "runoff_mm", "deficit_mm")
    return day_starts.withColumn(
        "evening", aggregate("changes", initial_state, update_balance)
    ).select(
        "point_id",
        date_from_unix_date("day").alias("local_date"),
        *(round_to_precision(col("evening")[name]).alias(name) for name in metrics),
    )
