SELECT
    address AS email,
    count(*) OVER (PARTITION BY address) AS occurrences,
    created_at,
    agency,
    destination,
    activation,
    locator,
    split_part(address, '@', 1) IN ('info', 'noreply') AS is_role
FROM ${valid_contact_rows}
QUALIFY 1 = row_number() OVER (
    PARTITION BY address
    ORDER BY created_at DESC NULLS LAST, agency, destination, activation, locator
)
