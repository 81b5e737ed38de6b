-- Reads the tables that marts.sql defines.
,
estimated AS (
    SELECT n.block_date, n.transaction_count AS network_transaction_count,
           CAST(coalesce(sum(f.transfer_count), 0) AS BIGINT) AS stablecoin_transfer_count,
           CAST(coalesce(sum(f.transaction_count), 0) AS BIGINT) AS stablecoin_transaction_count,
           CAST(coalesce(sum(f.active_wallet_count), 0) AS BIGINT) AS stablecoin_active_wallet_count,
           CAST(coalesce(sum(f.quantity_transferred), 0) AS DECIMAL(38,18)) AS stablecoin_quantity_transferred
    FROM network_0 n
    LEFT JOIN flows_0 f ON f.block_date = n.block_date AND f.asset_symbol IN ('CVD', 'HLD')
    GROUP BY n.block_date, n.transaction_count
)
,
scoped_network AS (SELECT * FROM network_0 WHERE block_date BETWEEN DATE '2024-03-20' AND DATE '2024-04-10'),
scoped_share AS (
    SELECT block_date, stablecoin_transaction_count, stablecoin_active_wallet_count,
           stablecoin_quantity_transferred,
           CASE WHEN network_transaction_count <> 0
                THEN CAST(stablecoin_transaction_count AS DOUBLE) / network_transaction_count ELSE 0.0 END
               AS share_of_network_transactions
    FROM estimated WHERE block_date BETWEEN DATE '2024-03-20' AND DATE '2024-04-10'
)
SELECT kpi, latest, prior_avg, latest - prior_avg AS delta, true AS share_is_estimated FROM (
    SELECT 'network_transactions' AS kpi,
           coalesce(max(v) FILTER (WHERE rn = 1), 0.0) AS latest,
           coalesce(avg(v) FILTER (WHERE rn BETWEEN 2 AND 8), 0.0) AS prior_avg
    FROM (SELECT CAST(transaction_count AS DOUBLE) AS v, row_number() OVER (ORDER BY block_date DESC) AS rn FROM scoped_network)
UNION ALL
    SELECT 'stablecoin_share' AS kpi,
           coalesce(max(v) FILTER (WHERE rn = 1), 0.0) AS latest,
           coalesce(avg(v) FILTER (WHERE rn BETWEEN 2 AND 8), 0.0) AS prior_avg
    FROM (SELECT CAST(share_of_network_transactions AS DOUBLE) AS v, row_number() OVER (ORDER BY block_date DESC) AS rn FROM scoped_share)
UNION ALL
    SELECT 'stablecoin_volume' AS kpi,
           coalesce(max(v) FILTER (WHERE rn = 1), 0.0) AS latest,
           coalesce(avg(v) FILTER (WHERE rn BETWEEN 2 AND 8), 0.0) AS prior_avg
    FROM (SELECT CAST(stablecoin_quantity_transferred AS DOUBLE) AS v, row_number() OVER (ORDER BY block_date DESC) AS rn FROM scoped_share)
UNION ALL
    SELECT 'active_wallets' AS kpi,
           coalesce(max(v) FILTER (WHERE rn = 1), 0.0) AS latest,
           coalesce(avg(v) FILTER (WHERE rn BETWEEN 2 AND 8), 0.0) AS prior_avg
    FROM (SELECT CAST(stablecoin_active_wallet_count AS DOUBLE) AS v, row_number() OVER (ORDER BY block_date DESC) AS rn FROM scoped_share)
)
