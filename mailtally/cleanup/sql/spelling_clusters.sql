WITH RECURSIVE words AS (SELECT email AS word, occurrences FROM ${address_counts}),
edges AS ${one_edit_links},
reach(email, word) AS (
    SELECT a, a FROM edges
    UNION
    SELECT email, b FROM reach JOIN edges ON a = word
)
SELECT
    email,
    first(word ORDER BY occurrences DESC, word) AS canonical_email,
    count(*) AS cluster_size,
    sum(occurrences)::BIGINT AS cluster_rows
FROM reach JOIN words USING (word)
GROUP BY email
