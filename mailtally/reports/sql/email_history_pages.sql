SELECT email, occurrences, first_seen, last_seen, ahead // 10 AS page, (ahead % 10 + 1)::INT AS line
FROM (
    SELECT *, row_number() OVER (ORDER BY occurrences DESC, email) - 1 AS ahead FROM stored_history
)
