-- Reads the tables that marts.sql defines.
SELECT asset_symbol, wallet_address, issuer, gross_inflow, gross_outflow, net_flow,
       transaction_count, is_contract
FROM wallet_activity
ORDER BY abs(net_flow) DESC NULLS LAST,
         asset_symbol ASC NULLS LAST, asset_name ASC NULLS LAST, issuer ASC NULLS LAST, wallet_address ASC
LIMIT 50
