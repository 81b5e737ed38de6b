-- Reads the tables that marts.sql defines.
SELECT block_date, asset_name, asset_symbol, issuer, transfer_count, transaction_count, active_wallet_count,
       CAST(quantity_transferred AS DOUBLE) AS quantity_transferred, CAST(minted_quantity AS DOUBLE) AS minted_quantity,
       CAST(burned_quantity AS DOUBLE) AS burned_quantity, CAST(net_issuance AS DOUBLE) AS net_issuance,
       mint_event_count, burn_event_count
FROM flows_0
