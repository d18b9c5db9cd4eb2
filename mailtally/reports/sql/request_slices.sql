-- The archive rows in the slice of each well-formed request.
SELECT request_id, archive.*
FROM ${checked_requests}, ${archive_rows} archive
WHERE NOT rejected
    AND (start_date IS NULL OR created_at >= start_date)
    AND (end_date IS NULL OR created_at <= end_date)
    AND if(agency_pattern <> '', try(regexp_matches(agency, agency_pattern, 'i')), true)
    AND if(
        destination_pattern <> '', try(regexp_matches(destination, destination_pattern, 'i')), true
    )
    AND if(activation_pattern <> '', try(regexp_matches(activation, activation_pattern, 'i')), true)
    AND if(locator_pattern <> '', try(regexp_matches(locator, locator_pattern, 'i')), true)
