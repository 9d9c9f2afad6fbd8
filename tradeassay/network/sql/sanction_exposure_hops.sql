WITH RECURSIVE links AS {{vendor_links}},
reached (vendor_id, hops, nearest_source) USING KEY (vendor_id) AS (
    SELECT DISTINCT vendor_id, 0, vendor_id
    FROM ledger JOIN {{screened_countries}} USING (vendor_country) WHERE flagged
    UNION ALL
    SELECT partner_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (vendor_id)
    WHERE partner_id NOT IN (SELECT vendor_id FROM recurring.reached)
    GROUP BY partner_id
)
SELECT * FROM reached
