SELECT
    request_id,
    rejected,
    if(rejected, NULL, count(has_email)) AS total,
    if(rejected, NULL, count(*) FILTER (has_email)) AS with_email,
    if(rejected, NULL, count(address)) AS valid,
    if(rejected, NULL, count(address)) AS sendable,
    if(rejected, NULL, count(DISTINCT address)) AS unique_sendable
FROM ${checked_requests} LEFT JOIN ${request_slices} USING (request_id)
GROUP BY request_id, rejected
