-- Reads the tables that marts.sql defines.
SELECT transaction_hash, block_timestamp, block_date, token_address, from_address, to_address,
       asset_name, asset_symbol, issuer, TRY_CAST(CASE WHEN units < 0 THEN '-' ELSE '' END || CAST(abs(units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS quantity_token
FROM tracked_units
