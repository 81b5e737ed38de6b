-- Reads the tables that marts.sql defines.
,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY asset_symbol ORDER BY block_date DESC, asset_name ASC) AS rn
    FROM flows_0
)
SELECT l.asset_symbol, l.block_date, l.issuer, l.quantity_transferred, l.net_issuance, l.minted_quantity,
       l.burned_quantity, l.active_wallet_count, l.transfer_count,
       coalesce((SELECT avg(CAST(p.active_wallet_count AS DOUBLE)) FROM ranked p
                 WHERE p.asset_symbol IS NOT DISTINCT FROM l.asset_symbol AND p.rn BETWEEN 2 AND 8), 0.0)
           AS prior_avg_active_wallets
FROM ranked l WHERE l.rn = 1
