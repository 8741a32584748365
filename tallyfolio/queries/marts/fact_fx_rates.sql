-- The last rate of each asset currency on or before each calendar day.
SELECT date_id || ':' || currency_code AS currency_rate_id, date_id, currency_code,
       if(currency_code = 'EUR', 1, rate) AS currency_rate
FROM (SELECT currency_code, unnest((SELECT list(date) FROM dim_date)) AS date FROM dim_assets GROUP BY currency_code)
JOIN dim_date USING (date)
ASOF LEFT JOIN (SELECT * FROM stage_fx_rates WHERE date >= DATE '2000-01-01') USING (currency_code, date)
