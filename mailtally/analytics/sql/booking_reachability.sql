WITH bookings AS (
    SELECT
        agency,
        count(DISTINCT address) AS addresses,
        min(created_at) FILTER (address IS NOT NULL) > min(created_at) AS came_later
    FROM ${dated_contact_rows}
    WHERE locator <> ''
    GROUP BY agency, locator
)
SELECT
    agency,
    count(*) AS bookings,
    count(*) FILTER (addresses > 0) AS reachable,
    count(*) FILTER (came_later) AS recovered,
    count(*) FILTER (addresses > 1) AS multi_address,
    100 * count(*) FILTER (addresses > 0) / count(*) AS reachable_pct
FROM bookings
GROUP BY agency
