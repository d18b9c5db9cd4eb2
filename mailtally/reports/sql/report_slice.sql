-- The archive rows that the filtered report is about.
SELECT *
FROM ${archive_rows}
WHERE created_at BETWEEN '2023-12-15' AND '2024-09-30'
    AND regexp_matches(destination, 'bahía|isla', 'i')
    AND regexp_matches(activation, '^(booking|check)', 'i')
