-- The inbox's trades that staging accepts, cleaned.
SELECT file_id, line_no, upper(ticker) AS ticker, trade_price, amount,
       try_cast(regexp_extract(left(replace(trade_date, '.', '-'), 10), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS date
FROM read_trade_inbox
WHERE date IS NOT NULL AND ticker IS NOT NULL AND currency_code IS NOT NULL
  AND isfinite(trade_price) AND isfinite(amount)
