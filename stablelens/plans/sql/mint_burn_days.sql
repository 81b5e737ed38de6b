-- Reads the tables that marts.sql defines.
SELECT block_date, asset_symbol, issuer, minted_quantity, burned_quantity, net_issuance,
       mint_event_count, burn_event_count
FROM daily_asset_flows
WHERE mint_event_count > 0 OR burn_event_count > 0
ORDER BY block_date DESC, abs(net_issuance) DESC NULLS LAST,
         asset_symbol ASC NULLS LAST, asset_name ASC NULLS LAST, issuer ASC NULLS LAST
LIMIT 100
