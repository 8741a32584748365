-- Raw trades with the date that their text spells, if any.
SELECT *, try_cast(regexp_extract(left(replace(trade_date, '.', '-'), 10), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS date
FROM raw_transactions
