SELECT address AS email, message_id, received_at, agency
FROM ${feed_messages}
WHERE address IS NOT NULL AND address NOT IN (SELECT email FROM stored_history)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY received_at, message_id) = 1
