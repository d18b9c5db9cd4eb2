WITH RECURSIVE valid AS ${valid_contact_rows},
pairs AS (
    SELECT *
    FROM (SELECT DISTINCT address, locator FROM valid WHERE locator <> '')
    QUALIFY count(*) OVER (PARTITION BY address) <= 10
        AND count(*) OVER (PARTITION BY locator) <= 10
),
edges AS (SELECT x.address AS a, y.address AS b FROM pairs x JOIN pairs y USING (locator)),
reach(email, member) AS (
    SELECT address, address FROM valid
    UNION
    SELECT email, b FROM reach JOIN edges ON a = member
)
SELECT email, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY email
