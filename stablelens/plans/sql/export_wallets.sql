-- Reads the tables that marts.sql defines.
SELECT * FROM wallet_activity
ORDER BY abs(net_flow) DESC NULLS LAST, transaction_count DESC,
         asset_symbol ASC NULLS LAST, asset_name ASC NULLS LAST, issuer ASC NULLS LAST, wallet_address ASC
LIMIT 100
