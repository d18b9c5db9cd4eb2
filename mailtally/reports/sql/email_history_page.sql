SELECT * EXCLUDE (page, line) FROM ${email_history_pages} WHERE page = 1
