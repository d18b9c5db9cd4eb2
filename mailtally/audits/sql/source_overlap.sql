WITH sightings AS (
    SELECT address, 'contacts' AS source FROM ${contact_rows}
    UNION ALL SELECT address, 'referrals' FROM ${referral_rows}
    UNION ALL SELECT address, 'archive' FROM ${archive_rows}
)
SELECT
    'contacts' IN sources AS in_contacts,
    'referrals' IN sources AS in_referrals,
    'archive' IN sources AS in_archive,
    count(*) AS addresses,
    sum(len(sources))::BIGINT AS valid_rows
FROM (SELECT list(source) AS sources FROM sightings WHERE address IS NOT NULL GROUP BY address)
GROUP BY ALL
