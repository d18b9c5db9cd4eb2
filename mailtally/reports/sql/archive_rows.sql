-- Every archive row with its classified email.
SELECT * FROM detail_archive JOIN ${other_emails} ON email IS NOT DISTINCT FROM typed
