SELECT vendor_id, vendor_country, count(*) AS total_txns,
       coalesce(sum(ledger.total_value_usd), 0) AS total_value_usd,
       avg(ledger.total_value_usd) AS avg_value_usd,
       (replace(lower(regexp_replace(vendor_country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
                ' ', '_')
        IN (SELECT replace(lower(regexp_replace(place, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
                           ' ', '_')
            FROM sanctioned_places WHERE short_list))::INTEGER AS is_sanctioned
FROM ledger GROUP BY vendor_id, vendor_country
