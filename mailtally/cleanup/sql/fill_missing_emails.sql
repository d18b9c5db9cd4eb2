WITH booked AS (
    SELECT *, [agency, locator] AS booking FROM ${dated_contact_rows} WHERE locator <> ''
),
known AS (
    SELECT booking, created_at AS proposed_from, min(address) AS proposed_email
    FROM booked
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, locator, created_at, proposed_email, proposed_from
FROM booked
ASOF LEFT JOIN known ON booked.booking = known.booking AND created_at >= proposed_from
WHERE address IS NULL
