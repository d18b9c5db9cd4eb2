WITH contacts AS (FROM detail_archive)
SELECT * FROM ${occurrences_by_dimension}
