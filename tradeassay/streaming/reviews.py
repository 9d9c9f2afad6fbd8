"""Join the stream of booked transactions to the stream of investigator reviews.

Either side may arrive first, with unbounded delay. Both are therefore appended to stored tables,
and each micro-batch is joined to the relevant time range of the other side's table. The streaming
query itself is stateless and never drops late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently, materialize, scratch_scope
from tradeassay.sinks.store import Store
from tradeassay.streaming.runner import StreamingJob, start

# A review counts as a fresh label if it occurs within this many hours after the booking.
REVIEW_WINDOW_HOURS = 720

_WINDOW_MICROS = REVIEW_WINDOW_HOURS * 3600 * 10**6


def start_review_matching_stream(
    ledger: DataFrame, reviews: DataFrame, store: Store, every: str | None = None
) -> StreamingJob:
    """Append each verdict issued within the review window after its transaction was booked."""
    # Epoch microseconds allow Parquet data skipping and are independent of the time zone.
    booking_stream = ledger.selectExpr(
        "transaction_id", "vendor_id", "unix_micros(booked_at) AS booked"
    )
    verdict_stream = reviews.filter("is_fraud IS NOT NULL").selectExpr(
        "review_id",
        "transaction_id",
        "is_fraud AS verdict",
        "unix_micros(reviewed_at) AS reviewed",
    )
    bookings = store.live_table("bookings")
    verdicts = store.live_table("verdicts")
    matches = store.live_table("review_matches", ["review_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            df = materialize(batch_df, store.spark)
            new_bookings = df.filter("booked IS NOT NULL").select(
                *booking_stream.columns
            )
            new_verdicts = (
                df.filter("reviewed IS NOT NULL")
                .select(*verdict_stream.columns)
                .distinct()
            )
            written_dfs = run_concurrently(
                store.spark,
                lambda: bookings.write(new_bookings, batch_id),
                lambda: verdicts.write(new_verdicts, batch_id),
            )
            matches.write(
                _find_new_matches(*written_dfs, bookings.read(), verdicts.read()),
                batch_id,
            )

    combined_stream = booking_stream.unionByName(
        verdict_stream, allowMissingColumns=True
    )
    return StreamingJob(
        matches,
        [start(combined_stream, store, "review_matches", write_batch, every=every)],
    )


def _find_new_matches(
    new_bookings: DataFrame,
    new_verdicts: DataFrame,
    bookings: DataFrame,
    verdicts: DataFrame,
) -> DataFrame:
    """Return matches where at least one side is new. The stored tables include the new rows."""
    reviewed_ids = Lookup(
        new_verdicts.select("transaction_id").distinct(), ["transaction_id"]
    )
    candidate_bookings = _filter_to_join_window(
        bookings, "booked", new_verdicts, "reviewed", -_WINDOW_MICROS
    )
    candidate_verdicts = _filter_to_join_window(
        verdicts, "reviewed", new_bookings, "booked", _WINDOW_MICROS
    )
    join_inputs = (
        materialize(reviewed_ids.attach(candidate_bookings, "inner")),
        new_verdicts,
    ), (new_bookings, candidate_verdicts)
    new_verdict_matches, new_booking_matches = (
        Lookup(bookings_df, ["transaction_id"]).attach(
            verdicts_df, "inner", "review_id"
        )
        for bookings_df, verdicts_df in join_inputs
    )
    return (
        new_verdict_matches.unionByName(new_booking_matches)
        .filter(f"reviewed - booked BETWEEN 0 AND {_WINDOW_MICROS}")
        .withColumn("wait_seconds", F.expr("(reviewed - booked) DIV 1000000"))
        .select("review_id", "transaction_id", "vendor_id", "verdict", "wait_seconds")
        .distinct()
    )


def _filter_to_join_window(
    stored_df: DataFrame,
    time_col: str,
    batch_df: DataFrame,
    batch_time_col: str,
    offset_micros: int,
) -> DataFrame:
    min_ts, max_ts = batch_df.agg(F.min(batch_time_col), F.max(batch_time_col)).first()
    if min_ts is None:
        return stored_df.limit(0)
    return stored_df.filter(
        F.col(time_col).between(
            min_ts + min(offset_micros, 0), max_ts + max(offset_micros, 0)
        )
    )
