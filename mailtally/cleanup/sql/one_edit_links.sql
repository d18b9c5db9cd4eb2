-- Both directions of every pair in words(word) that is one edit apart. A '?' marks the place of a
-- replaced character; deletions and swaps are applied and looked up.
WITH spots AS (SELECT word, unnest(generate_series(1, length(word))) AS i FROM words),
blanked AS (SELECT word, left(word, i - 1) || '?' || word[i + 1:] AS mask FROM spots),
links AS (
    SELECT x.word AS a, y.word AS b FROM blanked x JOIN blanked y USING (mask)
    UNION ALL
    SELECT word, left(word, i - 1) || word[i + 1:] FROM spots
    UNION ALL
    SELECT word, left(word, i - 1) || word[i + 1] || word[i] || word[i + 2:] FROM spots
),
real_links AS (FROM links WHERE a <> b AND b IN (SELECT word FROM words))
SELECT a, b FROM real_links UNION SELECT b, a FROM real_links
