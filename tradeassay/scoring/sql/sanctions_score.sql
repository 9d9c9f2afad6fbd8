SELECT transaction_id, country_norm, if(flagged, 100, 0)::DOUBLE AS ofac_risk_score
FROM ledger JOIN {{screened_countries}} USING (vendor_country)
