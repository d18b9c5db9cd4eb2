WITH booked AS (FROM ${feed_messages} WHERE locator <> '')
SELECT bad.message_id, good.message_id AS correction_id, good.address AS corrected_email
FROM (FROM booked WHERE address IS NULL) bad
LEFT JOIN (FROM booked WHERE address IS NOT NULL) good
    ON good.locator = bad.locator
    AND good.agency IS NOT DISTINCT FROM bad.agency
    AND good.received_at > bad.received_at
    AND good.received_at <= bad.received_at + INTERVAL 24 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY bad.message_id ORDER BY good.received_at, good.message_id
)
