WITH folders AS (
    SELECT email, created_at
    FROM detail_archive
    WHERE created_at NOT BETWEEN '2024-12-01' AND '2025-01-31'
    UNION ALL
    SELECT email, created_at
    FROM ${export_detail}
    WHERE created_at BETWEEN '2024-12-01' AND '2025-01-31'
)
SELECT
    year(created_at)::INT AS year,
    month(created_at)::INT AS month,
    count(*) AS row_count,
    count(DISTINCT email) AS raw_emails,
    min(created_at) AS first_day,
    max(created_at) AS last_day
FROM folders
GROUP BY ALL
