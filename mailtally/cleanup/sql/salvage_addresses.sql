WITH pieces AS (
    SELECT line, unnest(regexp_split_to_array(email, '[\pZ\t-\r\x1C-\x1F\x85,;:/<>()"]')) AS piece
    FROM (SELECT email, row_number() OVER () AS line FROM ${contact_rows} WHERE address IS NULL)
),
salvaged AS (
    SELECT lower(piece) AS email, count(DISTINCT line) AS source_rows
    FROM pieces
    WHERE regexp_full_match(piece, '[A-Za-z0-9._%+''-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    GROUP BY ALL
)
SELECT *, email IN (SELECT address FROM ${valid_contact_rows}) AS already_known FROM salvaged
