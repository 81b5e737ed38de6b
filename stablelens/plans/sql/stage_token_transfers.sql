-- Reads the tables that marts.sql defines.
SELECT transaction_hash, block_timestamp, block_date, token_address, from_address, to_address,
       CAST(quantity_raw AS DECIMAL(38,0)) AS quantity_raw
FROM staged_transfers
