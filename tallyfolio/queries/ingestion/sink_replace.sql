-- The metadata table after a load.
SELECT tickers, asset_name, exchange_code FROM extract_metadata
