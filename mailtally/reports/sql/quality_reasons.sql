WITH counts AS (
    SELECT
        count(address) AS valid,
        count(DISTINCT address) AS addresses,
        count(*) FILTER (address_rows > 1) AS repeated,
        count(*) FILTER (NOT has_email) AS blank,
        count(*) FILTER (has_email AND address IS NULL) AS invalid
    FROM (SELECT *, count(address) OVER (PARTITION BY address) AS address_rows FROM ${contact_rows})
)
SELECT
    unnest(['ok', 'duplicate', 'empty', 'invalid_format']) AS reason,
    unnest([valid, repeated - addresses, blank, invalid]) AS cnt_reference,
    unnest([addresses, valid - addresses, blank, invalid]) AS cnt_exclusive
FROM counts
