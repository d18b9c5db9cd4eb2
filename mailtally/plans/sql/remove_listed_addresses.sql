WITH held AS (
    SELECT 'history' AS table_name, first_seen AS day, email FROM stored_history
    UNION ALL
    SELECT 'detail', created_at::DATE, email FROM contacts WHERE created_at IS NOT NULL
),
pieces AS (
    SELECT email, unnest(regexp_split_to_array(email, '[\pZ\t-\r\x1C-\x1F\x85,;:/<>()"]')) AS piece
    FROM held
),
removed AS (
    SELECT DISTINCT email, true AS is_removed FROM pieces
    WHERE translate(piece, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (
        SELECT address FROM referrals JOIN ${other_emails} ON mail = typed
    )
)
SELECT
    table_name,
    date_trunc('month', day)::DATE AS month_start,
    count(is_removed) AS removed_rows,
    count(*) - removed_rows AS kept_rows,
    count(DISTINCT email) FILTER (is_removed IS NULL) AS kept_emails
FROM held LEFT JOIN removed USING (email)
GROUP BY table_name, month_start
