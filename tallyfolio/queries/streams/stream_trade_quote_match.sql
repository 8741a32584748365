-- Inbox trades with the quotes for their day that were fetched within 24 hours of the sheet.
SELECT file_id, line_no, response_id, ticker, date, trade_price, price AS close_price,
       trade_price / nullif(price, 0) AS ratio
FROM staged_inbox_trades
JOIN (SELECT DISTINCT file_id, received_at FROM trade_inbox) USING (file_id)
JOIN fetched_quotes USING (ticker, date)
WHERE fetched_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS
