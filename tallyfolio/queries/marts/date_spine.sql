-- Every day within the bounds.
SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM calendar_bounds
