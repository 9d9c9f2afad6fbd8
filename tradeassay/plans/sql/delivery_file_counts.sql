SELECT lines.file_name,
       count(*) FILTER (WHERE checked.line_id IS NULL) AS n_skipped,
       count(checked.line_id) - count(reason) AS n_valid,
       count(reason) AS n_rejected
FROM (SELECT DISTINCT line_id, file_name FROM ledger_lines) AS lines
LEFT JOIN {{checked_lines}} AS checked ON lines.line_id = checked.line_id
GROUP BY lines.file_name
