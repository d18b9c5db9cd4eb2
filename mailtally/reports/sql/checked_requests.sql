-- Every request with whether it is malformed. DuckDB's regular expressions stand in for Java's.
SELECT
    *,
    try(regexp_matches('', coalesce(agency_pattern, ''))) IS NULL
    OR try(regexp_matches('', coalesce(destination_pattern, ''))) IS NULL
    OR try(regexp_matches('', coalesce(activation_pattern, ''))) IS NULL
    OR try(regexp_matches('', coalesce(locator_pattern, ''))) IS NULL AS rejected
FROM report_requests
