-- The valid line in force for each delivered transaction.
SELECT * EXCLUDE (file_name, line_text, reason)
FROM {{checked_lines}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, line_id DESC) = 1
