-- Every element of each sound rate response.
SELECT response_id, element_no, element ->> 'date' AS dates, element ->> 'quote' AS currency_code,
       try_cast(element ->> 'rate' AS DOUBLE) AS rate
FROM (
    SELECT response_id, generate_subscripts(json_extract(body, '$[*]'), 1)::INTEGER AS element_no,
           unnest(json_extract(body, '$[*]')) AS element
    FROM judged_responses
    WHERE table_name = 'fx_responses' AND reason IS NULL
)
