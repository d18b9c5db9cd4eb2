WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY agency) AS addresses
    FROM (SELECT DISTINCT agency, address FROM ${valid_contact_rows} WHERE agency <> '')
)
SELECT
    a.agency AS agency_a,
    b.agency AS agency_b,
    a.addresses AS addresses_a,
    b.addresses AS addresses_b,
    count(*) AS shared_addresses,
    count(*) / (a.addresses + b.addresses - count(*)) AS jaccard
FROM members a JOIN members b ON a.address = b.address AND a.agency < b.agency
GROUP BY 1, 2, 3, 4
