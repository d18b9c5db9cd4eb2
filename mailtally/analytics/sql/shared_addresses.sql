WITH valid AS (
    SELECT *, count(*) OVER (PARTITION BY address, agency) AS agency_rows FROM ${valid_contact_rows}
)
SELECT
    address AS email,
    count(*) AS occurrences,
    count(DISTINCT nullif(locator, '')) AS bookings,
    count(DISTINCT nullif(agency, '')) AS agencies,
    first(agency ORDER BY agency_rows DESC, agency) FILTER (agency <> '') AS top_agency,
    100 * count(*) / (SELECT count(*) FROM valid) AS valid_share_pct
FROM valid
GROUP BY address
HAVING bookings > 10
