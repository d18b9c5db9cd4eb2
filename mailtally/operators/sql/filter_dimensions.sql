SELECT *
FROM contacts
WHERE regexp_matches(agency, '^web_', 'i')
    AND regexp_matches(destination, 'BAHÍA', 'i')
    AND regexp_matches(activation, 'check', 'i')
    AND regexp_matches(locator, '^[a-m]', 'i')
