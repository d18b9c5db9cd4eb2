-- Each distinct email of the archive, the feed and the referrals, classified like a contact's.
SELECT
    email AS typed,
    regexp_replace(email, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
        AS cleaned,
    cleaned IS DISTINCT FROM '' AS has_email,
    CASE WHEN regexp_full_match(cleaned, '[A-Za-z0-9._%+''-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        THEN lower(cleaned)
    END AS address,
    split_part(address, '@', 2) AS domain
FROM (
    SELECT email FROM detail_archive
    UNION SELECT email FROM contact_feed
    UNION SELECT mail FROM referrals
)
