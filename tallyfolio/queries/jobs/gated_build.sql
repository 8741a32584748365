-- A relation is skipped exactly when a check fails anywhere upstream of it.
WITH RECURSIVE inputs AS (
    SELECT relation, unnest(sources) AS source
    FROM (VALUES
        ('stage_trades', ['raw_transactions']), ('stage_prices', ['raw_asset_prices']),
        ('stage_fx_rates', ['raw_currency_exchange_price']), ('stage_metadata', ['raw_asset_metadatas']),
        ('dim_assets', ['stage_trades', 'stage_metadata']),
        ('dim_date', ['stage_trades', 'stage_prices', 'stage_fx_rates']),
        ('fact_transactions', ['stage_trades', 'dim_assets']),
        ('fact_asset_prices', ['stage_prices', 'dim_assets', 'dim_date']),
        ('fact_fx_rates', ['stage_fx_rates', 'dim_assets', 'dim_date']),
        ('daily_snapshot', ['fact_transactions', 'fact_asset_prices', 'fact_fx_rates', 'dim_assets'])
    ) AS declared(relation, sources)
), outcomes AS (
    SELECT relation, count_if(NOT passed)::BIGINT AS failed, sum(failures)::BIGINT AS found
    FROM quality_report
    GROUP BY relation
), skipped AS (
    SELECT relation FROM inputs WHERE source IN (SELECT relation FROM outcomes WHERE failed > 0)
    UNION SELECT inputs.relation FROM inputs JOIN skipped ON skipped.relation = inputs.source
)
SELECT relation, if(failed > 0, 'failed', 'passed') AS status, failed AS failed_checks, found AS failures
FROM outcomes ANTI JOIN skipped USING (relation)
UNION ALL SELECT relation, 'skipped', NULL, NULL FROM skipped
