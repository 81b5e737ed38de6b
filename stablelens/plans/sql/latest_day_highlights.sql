-- Reads the tables that marts.sql defines.
,
latest_day AS (
    SELECT coalesce((SELECT max(block_date) FROM daily_network_share),
                    (SELECT max(block_date) FROM daily_network_activity)) AS d
)
SELECT asset_symbol, issuer, CAST(quantity_transferred AS DOUBLE) AS quantity_transferred,
       CAST(net_issuance AS DOUBLE) AS net_issuance, CAST(active_wallet_count AS BIGINT) AS active_wallet_count
FROM flows_0 WHERE block_date = (SELECT d FROM latest_day)
