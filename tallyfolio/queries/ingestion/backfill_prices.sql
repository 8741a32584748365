-- The last fetched quote, at any place in a response, of each ticker and date without a staged price.
WITH elements AS (
    SELECT response_id, fetched_at, upper(ticker) AS ticker, unnest(json_extract(body, '$[*]')) AS element,
           generate_subscripts(json_extract(body, '$[*]'), 1) AS place
    FROM judged_responses
    WHERE table_name = 'price_responses'
), quotes AS (
    SELECT *, try_cast(regexp_extract(left(element ->> 'date', 10), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS date
    FROM elements
    WHERE json_type(element, '$.adjClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND date IS NOT NULL
)
SELECT DISTINCT ON (date, ticker) date, ticker, try_cast(element ->> 'adjClose' AS DOUBLE) AS price, response_id
FROM quotes ANTI JOIN stage_prices USING (date, ticker)
ORDER BY date, ticker, fetched_at DESC, response_id DESC, place
