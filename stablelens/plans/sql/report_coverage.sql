-- Reads the tables that marts.sql defines.
SELECT
    (SELECT min(block_date) FROM daily_asset_flows) AS first_flow_date,
    (SELECT max(block_date) FROM daily_asset_flows) AS last_flow_date,
    (SELECT coalesce(list_sort(list(DISTINCT asset_symbol) FILTER (WHERE asset_symbol IS NOT NULL)), [])
       FROM daily_asset_flows) AS symbols,
    (SELECT max(block_date) FROM daily_network_share) AS latest_share_date,
    (SELECT count(*) = 0 FROM daily_network_activity) AS network_empty,
    (SELECT count(*) = 0 FROM daily_asset_flows) AS flows_empty,
    (SELECT count(*) = 0 FROM daily_network_share) AS share_empty,
    (SELECT count(*) = 0 FROM wallet_activity) AS wallets_empty
