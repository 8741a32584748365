-- Every response with its parsed body and the reason to reject it, if there is one.
WITH parsed AS (
    SELECT *, try_cast(nullif(payload, '') AS JSON) AS body
    FROM (
        SELECT 'price_responses' AS table_name, * FROM price_responses
        UNION ALL BY NAME SELECT 'metadata_responses' AS table_name, * FROM metadata_responses
        UNION ALL BY NAME SELECT 'fx_responses' AS table_name, * FROM fx_responses
    )
)
SELECT *,
       CASE
           WHEN coalesce(payload, '') = '' THEN 'no_payload'
           WHEN body IS NULL THEN 'not_json'
           WHEN table_name = 'price_responses' AND json_type(body) = 'ARRAY' AND (
               json_array_length(body) = 0
               OR json_type(body, '$[0].date') = 'VARCHAR'
                  AND json_type(body, '$[0].adjClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           ) THEN NULL
           WHEN table_name = 'metadata_responses'
               AND json_type(body, '$.name') IN ('VARCHAR', 'NULL')
               AND json_type(body, '$.exchangeCode') IN ('VARCHAR', 'NULL') THEN NULL
           WHEN table_name = 'fx_responses' AND json_type(body) = 'ARRAY' AND json_array_length(body) = len([
               element FOR element IN json_extract(body, '$[*]')
               IF json_type(element, '$.date') = 'VARCHAR' AND json_type(element, '$.quote') = 'VARCHAR'
                  AND json_type(element, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           ]) THEN NULL
           ELSE 'wrong_shape'
       END AS reason
FROM parsed
