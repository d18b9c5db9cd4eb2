SELECT email, agency, destination, activation, locator, created_at
FROM detail_archive
WHERE created_at BETWEEN '2023-03-10' AND '2024-11-20'
    AND regexp_matches(agency, '^(web|tour)_', 'i')
    AND regexp_matches(destination, 'bahía|ondurí \(norte\)', 'i')
    AND regexp_matches(activation, 'booking|check_(in|out)', 'i')
    AND regexp_matches(locator, '[a-m]', 'i')
