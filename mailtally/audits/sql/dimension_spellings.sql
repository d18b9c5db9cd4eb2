WITH counts AS (
    SELECT
        column_name,
        value,
        count(*) AS row_count,
        regexp_replace(value, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
            AS bare
    FROM contacts UNPIVOT (value FOR column_name IN (agency, destination, activation))
    GROUP BY column_name, value
)
SELECT column_name, value, row_count, first(value) OVER alike AS usual_value
FROM counts
WINDOW alike AS (
    PARTITION BY column_name, lower(strip_accents(bare)) ORDER BY row_count DESC, value
)
QUALIFY value <> usual_value
