WITH chosen AS (
    SELECT * FROM {{score_ledger}}
    WHERE commodity IN ('Gold_Bullion', 'Copper_Cathode') AND risk_tier <> 'LOW'
)
SELECT * FROM (
    WITH ledger AS (SELECT * FROM chosen)
    SELECT 'risk_heatmap' AS panel, vendor_country AS label, commodity AS sublabel,
           round(avg(composite_risk_score)::DECIMAL(28, 11), 2)::DOUBLE AS figure
    FROM ledger GROUP BY vendor_country, commodity
    UNION ALL
    SELECT 'benford_digit_table', digit::VARCHAR, '', observed_pct FROM {{benford_digit_table}}
    UNION ALL
    SELECT 'outlier_scatter', point_class, '', count(*) FROM {{outlier_scatter}} GROUP BY point_class
    UNION ALL
    SELECT 'monthly_risk_trend', strftime(txn_date, '%Y-%m'), '', count(*) FROM ledger GROUP BY 2
    UNION ALL
    SELECT 'fraud_type_breakdown', fraud_type, '', n_txns FROM {{fraud_type_breakdown}}
    UNION ALL
    SELECT 'country_risk_bands', vendor_country, '',
           round(avg(composite_risk_score)::DECIMAL(28, 11), 2)::DOUBLE
    FROM ledger GROUP BY vendor_country
    UNION ALL
    (SELECT 'top_risk_vendors', vendor_id, vendor_country,
            round(avg(composite_risk_score)::DECIMAL(28, 11), 2)::DOUBLE
     FROM ledger GROUP BY vendor_id, vendor_country ORDER BY 4 DESC NULLS LAST, 2, 3 LIMIT 50)
)
