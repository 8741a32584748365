-- The calendar with its keys, parts and names.
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date, year(date) AS date_year, month(date) AS date_month,
       monthname(date) AS date_month_name, day(date) AS date_day, dayname(date) AS date_weekday
FROM date_spine
