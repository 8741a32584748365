-- The trade facts without their ids, which stem from the layout of the ledger's files.
SELECT date_id, ticker_id, ticker, trade_price, amount
FROM stage_trades JOIN unambiguous_assets USING (ticker) JOIN date_key USING (date)
