SELECT
    row_id,
    email,
    count(address) OVER same AS address_rows,
    count(address) OVER same > 1 AS is_duplicate
FROM ${contact_rows}
WINDOW same AS (PARTITION BY address)
