SELECT commodity, price_unit, max(price_date) AS price_date,
       round(arg_max(market_close, price_date), 4) AS spot_price
FROM commodities LEFT JOIN {{market_closes}} USING (commodity)
GROUP BY commodity, price_unit
