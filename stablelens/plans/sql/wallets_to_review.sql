-- Reads the tables that marts.sql defines.
SELECT asset_symbol, wallet_address, issuer, CAST(net_flow AS DOUBLE) AS net_flow, transaction_count
FROM wallet_activity
ORDER BY abs(net_flow) DESC NULLS LAST, transaction_count DESC,
         asset_symbol ASC NULLS LAST, wallet_address ASC, asset_name ASC NULLS LAST, issuer ASC NULLS LAST
LIMIT 5
