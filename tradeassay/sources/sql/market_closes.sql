-- Each commodity's last polled close per day, in the commodity's price unit.
SELECT commodity, price_date, close_price * factor AS market_close
FROM spot_quotes JOIN commodities USING (ticker)
WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY commodity, price_date
                           ORDER BY fetched_at DESC, quote_id DESC) = 1
