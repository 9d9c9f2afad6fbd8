WITH RECURSIVE links AS {{vendor_links}},
reach AS (
    SELECT vendor_id, vendor_id AS member FROM links
    UNION
    SELECT reach.vendor_id, partner_id FROM reach JOIN links ON links.vendor_id = member
),
degrees AS (SELECT vendor_id, count(*) AS n_links FROM links GROUP BY vendor_id),
fraud AS (SELECT vendor_id AS member, count(*) FILTER (is_fraud = 1) AS n FROM ledger GROUP BY 1)
SELECT vendor_id, min(member) AS ring_id, count(*) AS ring_size, n_links,
       sum(n)::BIGINT AS ring_fraud_txns
FROM reach JOIN degrees USING (vendor_id) JOIN fraud USING (member)
GROUP BY vendor_id, n_links
