-- Net cash invested up to each day.
SELECT date_id, ticker, cumulative_cost, cumulative_cost_base FROM daily_valuation
