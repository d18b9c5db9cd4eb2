-- Every contact with its day, stripped email, address, domain and engagement numbers.
SELECT
    *,
    CAST(created_at AS DATE) AS metric_date,
    regexp_replace(email, '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g')
        AS cleaned,
    cleaned IS DISTINCT FROM '' AS has_email,
    CASE WHEN regexp_full_match(cleaned, '[A-Za-z0-9._%+''-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        THEN lower(cleaned)
    END AS address,
    split_part(address, '@', 2) AS domain,
    coalesce(
        CASE WHEN regexp_full_match(opens, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(opens AS DECIMAL(28, 6))
        END, 0
    ) AS opens_value,
    coalesce(
        CASE WHEN regexp_full_match(clicks, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(clicks AS DECIMAL(28, 6))
        END, 0
    ) AS clicks_value
FROM contacts
