SELECT * FROM ${range_email_counts} WHERE occurrences > 1 ORDER BY occurrences DESC, email LIMIT 20
