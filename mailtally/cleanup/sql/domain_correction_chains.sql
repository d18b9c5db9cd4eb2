WITH RECURSIVE words AS (SELECT domain AS word, valid_rows FROM ${domain_sizes}),
parents AS (
    SELECT a AS child, first(b ORDER BY y.valid_rows DESC, b) AS parent
    FROM ${one_edit_links}
    JOIN words x ON x.word = a
    JOIN words y ON y.word = b
    WHERE y.valid_rows > x.valid_rows
    GROUP BY a
),
walks(word, reached, steps) AS (
    SELECT word, word, 0 FROM words
    UNION ALL
    SELECT word, parent, steps + 1 FROM walks JOIN parents ON child = reached
),
roots AS (SELECT word, arg_max(reached, steps) AS root, max(steps) AS hops FROM walks GROUP BY word)
SELECT
    word AS domain,
    valid_rows,
    parent AS parent_domain,
    root AS root_domain,
    hops,
    sum(valid_rows) OVER (PARTITION BY root)::BIGINT AS root_rows
FROM words JOIN roots USING (word) LEFT JOIN parents ON child = word
