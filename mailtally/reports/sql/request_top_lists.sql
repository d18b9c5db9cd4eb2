WITH valid AS (FROM ${request_slices} WHERE address IS NOT NULL),
counts AS (
    SELECT request_id, 'domain' AS list_name, split_part(cleaned, '@', 2) AS label, count(*) AS cnt
    FROM valid
    GROUP BY ALL
    UNION ALL
    SELECT request_id, 'repeated', address, count(*) FROM valid GROUP BY ALL HAVING count(*) > 1
)
SELECT
    request_id,
    list_name,
    row_number() OVER (PARTITION BY request_id, list_name ORDER BY cnt DESC, label)::INT AS place,
    label,
    cnt
FROM counts
QUALIFY place <= if(list_name = 'domain', 10, 20)
