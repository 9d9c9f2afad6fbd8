"""Streaming monitors for booked transactions and market quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.detectors.market import flag_daily_drift, compute_mean_benchmarks
from tradeassay.detectors.structuring import structuring_windows
from tradeassay.detectors.vendors import assign_laundering_tiers
from tradeassay.functions.numeric import total
from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.spot_prices import get_daily_closes
from tradeassay.streaming.runner import StreamingJob, start

# A transaction booked more than this many days after its trade date is late.
BOOKING_GRACE_DAYS = 7

_SECONDS_PER_DAY = 86_400


def start_structuring_monitor(
    ledger: DataFrame, store: Store, every: str | None = None
) -> StreamingJob:
    """Track one-week sliding windows in which a vendor made several near-threshold payments."""
    windows = structuring_windows(ledger)
    return _start_upsert_stream(
        windows, store, "structuring_windows", ["vendor_id", "window_start"], every
    )


def start_vendor_tier_monitor(
    ledger: DataFrame, inputs: Inputs, store: Store, every: str | None = None
) -> StreamingJob:
    """Track each vendor's laundering tier. Each micro-batch upserts only the affected vendors."""
    tiers = assign_laundering_tiers(ledger, inputs["sanctioned_places"])
    return _start_upsert_stream(tiers, store, "vendor_tiers", ["vendor_id"], every)


def start_daily_totals_monitor(
    ledger: DataFrame, store: Store, every: str | None = None
) -> StreamingJob:
    """Track daily on-time and late totals per commodity; copy late rows to ``late_bookings``."""
    is_late = _is_late()
    value = F.col("total_value_usd")
    keys = ["txn_date", "commodity"]
    totals = ledger.groupBy(*keys).agg(
        F.count_if(~is_late).alias("n_on_time"),
        F.count_if(is_late).alias("n_late"),
        total(F.when(~is_late, value)).alias("on_time_value_usd"),
        total(F.when(is_late, value)).alias("late_value_usd"),
    )
    job = _start_upsert_stream(totals, store, "daily_totals", keys, every)
    late_bookings = store.live_table("late_bookings")
    side_output = start(
        ledger.filter(is_late), store, "late_bookings", late_bookings.write, every=every
    )
    return StreamingJob(job.table, [*job.queries, side_output])


def start_spot_drift_monitor(
    quotes: DataFrame, inputs: Inputs, store: Store, every: str | None = None
) -> StreamingJob:
    """Track daily drift between market prices and ledger benchmarks as quotes are revised.

    The benchmarks are snapshotted on the first run.
    """
    benchmark_snapshot = store.table("baseline_benchmarks")
    if not benchmark_snapshot.exists():
        benchmark_snapshot.replace(compute_mean_benchmarks(inputs["ledger"]))
    drift = flag_daily_drift(
        get_daily_closes(quotes), inputs["commodities"], benchmark_snapshot.read()
    )
    return _start_upsert_stream(
        drift, store, "spot_drift", ["commodity", "price_date"], every
    )


def _is_late() -> Column:
    """Flag late bookings using the UTC booking date, regardless of the session time zone."""
    booking_day = F.floor(F.unix_seconds("booked_at") / _SECONDS_PER_DAY)
    return booking_day - F.unix_date("txn_date") > BOOKING_GRACE_DAYS


def _start_upsert_stream(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    keys: list[str],
    every: str | None,
) -> StreamingJob:
    table = store.live_table(name, keys)
    return StreamingJob(
        table, [start(aggregated_df, store, name, table.write, "update", every)]
    )
