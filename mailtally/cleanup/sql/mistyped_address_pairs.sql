WITH words AS (SELECT email AS word, occurrences FROM ${address_counts})
SELECT a AS email_a, b AS email_b, x.occurrences AS rows_a, y.occurrences AS rows_b
FROM ${one_edit_links}
JOIN words x ON x.word = a
JOIN words y ON y.word = b
WHERE a < b
