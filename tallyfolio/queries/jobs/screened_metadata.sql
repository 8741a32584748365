-- Descriptions that share neither their ticker nor their name.
SELECT *
FROM stage_metadata
QUALIFY count(*) OVER (PARTITION BY ticker) = 1 AND count(*) OVER (PARTITION BY asset_name) = 1
