WITH judged AS (
    SELECT *, make_timestamp(epoch_us(booked_at))::DATE - txn_date > 7 AS late FROM ledger
)
SELECT txn_date, commodity, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       coalesce(sum(total_value_usd) FILTER (NOT late), 0) AS on_time_value_usd,
       coalesce(sum(total_value_usd) FILTER (late), 0) AS late_value_usd
FROM judged GROUP BY txn_date, commodity
