-- Rows added and rows held, per raw table and code.
SELECT table_name, coalesce(upper(typed), '') AS code, count_if(loaded)::BIGINT AS rows_loaded, count(*) AS rows_after
FROM (
    SELECT 'raw_transactions' AS table_name, ticker AS typed, false AS loaded FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', ticker, true FROM read_trade_inbox
    UNION ALL SELECT 'raw_asset_prices', tickers, false FROM raw_asset_prices
    UNION ALL SELECT 'raw_asset_prices', tickers, true FROM loaded_prices
    UNION ALL SELECT 'raw_currency_exchange_price', currency_code, false FROM raw_currency_exchange_price
    UNION ALL SELECT 'raw_currency_exchange_price', currency_code, true FROM loaded_rates
    UNION ALL SELECT 'raw_asset_metadatas', tickers, true FROM loaded_metadata
)
GROUP BY ALL
