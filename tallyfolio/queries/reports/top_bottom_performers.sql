-- The first five assets by gain, from either end.
SELECT 'top' AS side, (row_number() OVER (ORDER BY total_gain DESC, ticker))::INTEGER AS rank,
       ticker, asset_name, total_gain
FROM closing_valuation
QUALIFY rank <= 5
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY total_gain, ticker))::INTEGER AS rank, ticker, asset_name, total_gain
FROM closing_valuation
QUALIFY rank <= 5
