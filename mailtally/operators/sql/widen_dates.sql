SELECT email, first_seen, last_seen FROM ${upsert_email_history}
