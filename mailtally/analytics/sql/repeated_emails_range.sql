WITH repeated AS (
    SELECT address AS email, count(*) AS occurrences, count(*) - 1 AS extra_rows
    FROM ${valid_contact_rows}
    WHERE metric_date BETWEEN '2025-09-01' AND '2025-09-30'
    GROUP BY address
    HAVING count(*) > 1
)
SELECT
    *,
    row_number() OVER ranking AS place,
    100 * sum(extra_rows) OVER ranking / sum(extra_rows) OVER () AS cumulative_pct
FROM repeated
WINDOW ranking AS (ORDER BY occurrences DESC, email)
