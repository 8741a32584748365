-- Units held per day.
SELECT date_id, ticker, cumulative_amount FROM daily_valuation
