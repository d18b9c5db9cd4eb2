WITH causes AS (
    SELECT
        activation,
        CASE
            WHEN cleaned IS NULL THEN 'null_value'
            WHEN strlen(cleaned) > length(cleaned) THEN 'non_ascii'
            WHEN cleaned NOT LIKE '%@%' THEN 'no_at'
            WHEN cleaned LIKE '%@%@%' THEN 'many_at'
            WHEN NOT regexp_matches(cleaned, '^[A-Za-z0-9._%+''-]+@') THEN 'bad_local'
            ELSE 'bad_domain'
        END AS cause,
        count(*) AS invalid_rows
    FROM ${contact_rows}
    WHERE has_email AND address IS NULL
    GROUP BY ALL
)
SELECT *, 100 * invalid_rows / sum(invalid_rows) OVER (PARTITION BY activation) AS share_pct
FROM causes
