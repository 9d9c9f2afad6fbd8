WITH days AS (
    SELECT DISTINCT price_date
    FROM spot_quotes JOIN commodities USING (ticker)
    WHERE commodity IN ('Gold_Bullion', 'Silver_Ingot', 'Copper_Cathode', 'Aluminum_Ingot')
), closes AS (
    SELECT commodity, price_date, close_price
    FROM spot_quotes JOIN commodities USING (ticker)
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commodity, price_date
                               ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT price_date,
       max(close_price) FILTER (commodity = 'Gold_Bullion') AS gold_bullion,
       max(close_price) FILTER (commodity = 'Silver_Ingot') AS silver_ingot,
       max(close_price) FILTER (commodity = 'Copper_Cathode') AS copper_cathode,
       max(close_price) FILTER (commodity = 'Aluminum_Ingot') AS aluminum_ingot
FROM days LEFT JOIN closes USING (price_date)
WHERE price_date > (SELECT max(price_date) - INTERVAL 1 YEAR FROM days)
GROUP BY price_date
