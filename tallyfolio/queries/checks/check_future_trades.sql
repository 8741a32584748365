-- Booked trades after the valuation day.
SELECT date_id, ticker, trade_price, amount FROM booked_trades WHERE date_id > 20251231
