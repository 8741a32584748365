-- The fetch lists, less the codes that extraction finds something for, with the best that came for each.
SELECT list_name, code,
       CASE WHEN count(response_id) = 0 THEN 'no_response'
            WHEN count(response_id) = count(judged_responses.reason) THEN 'rejected'
            ELSE 'not_found' END AS reason
FROM (
    SELECT * FROM fetch_lists
    EXCEPT SELECT 'metadata', upper(tickers) FROM extract_metadata
    EXCEPT SELECT 'prices', upper(tickers) FROM extract_prices
    EXCEPT SELECT 'rates', upper(currency_code) FROM extract_fx_rates
)
LEFT JOIN judged_responses
    ON table_name = CASE list_name WHEN 'prices' THEN 'price' WHEN 'rates' THEN 'fx' ELSE list_name END || '_responses'
    AND if(list_name = 'rates', '', code) = ifnull(upper(ticker), '')
GROUP BY list_name, code
