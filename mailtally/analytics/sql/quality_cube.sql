SELECT
    grouping(agency, destination, activation)::INT AS rolled_up,
    agency,
    destination,
    activation,
    count(*) AS total,
    count(*) FILTER (has_email) AS with_email,
    count(address) AS valid,
    count(DISTINCT address) AS unique_valid
FROM ${contact_rows}
GROUP BY CUBE (agency, destination, activation)
