-- Complete trades with a readable date and finite numbers.
SELECT date, upper(ticker) AS ticker, trade_price, upper(currency_code) AS currency_code, amount
FROM dated_trades
WHERE date IS NOT NULL AND ticker IS NOT NULL AND currency_code IS NOT NULL
  AND isfinite(trade_price) AND isfinite(amount)
