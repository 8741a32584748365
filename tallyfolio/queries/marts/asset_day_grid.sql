-- Every unambiguous ticker on every calendar day.
SELECT unnest((SELECT list(date_id) FROM dim_date)) AS date_id, ticker FROM unambiguous_assets
