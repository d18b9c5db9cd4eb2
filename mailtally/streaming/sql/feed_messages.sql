-- Every message once, with its classified email.
SELECT *
FROM (SELECT DISTINCT * FROM contact_feed)
JOIN ${other_emails} ON email IS NOT DISTINCT FROM typed
