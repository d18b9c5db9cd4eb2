WITH counts AS (
    SELECT
        column_name,
        value,
        count(*) AS n,
        regexp_replace(value, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
            AS bare
    FROM contacts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (email, agency, destination, activation, locator, opens, clicks)
    )
    GROUP BY column_name, value
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (bare = ''), 0)::BIGINT AS blank_rows,
    coalesce(sum(n) FILTER (bare NOT IN ('', value)), 0)::BIGINT AS padded_rows,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM unnest(
    ['email', 'agency', 'destination', 'activation', 'locator', 'opens', 'clicks']
) profiled(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
