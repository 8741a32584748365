-- The quotes that missing_price_estimates treats as missing.
SELECT ticker, date, previous_price, price FROM daily_returns WHERE plausible AND date >= DATE '2025-10-01'
