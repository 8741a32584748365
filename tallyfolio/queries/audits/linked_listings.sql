-- The least ticker that each one can reach through shared names.
WITH RECURSIVE named AS (
    SELECT ticker, asset_name FROM stage_metadata UNION SELECT ticker, asset_name FROM metadata_history
), reached AS (
    SELECT ticker, ticker AS other FROM named
    UNION
    SELECT reached.ticker, sharer.ticker
    FROM reached JOIN named ON named.ticker = reached.other JOIN named AS sharer USING (asset_name)
    WHERE asset_name <> ''
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
