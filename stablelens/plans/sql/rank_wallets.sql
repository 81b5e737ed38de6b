-- Reads the tables that marts.sql defines.
SELECT asset_symbol, issuer, wallet_address, transaction_count, gross_inflow, gross_outflow,
       net_flow, active_days, is_contract
FROM wallet_activity
WHERE NOT is_contract
ORDER BY gross_inflow DESC NULLS LAST,
         asset_symbol ASC NULLS LAST, asset_name ASC NULLS LAST, issuer ASC NULLS LAST, wallet_address ASC
LIMIT 25
