SELECT
    count(*) AS total,
    count(*) FILTER (has_email) AS with_email,
    count(address) AS valid,
    count(address) AS sendable,
    count(DISTINCT address) AS unique_sendable
FROM ${report_slice}
