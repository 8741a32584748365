-- The tickers with exactly one row in the asset dimension.
SELECT * FROM dim_assets QUALIFY count(*) OVER (PARTITION BY ticker) = 1
