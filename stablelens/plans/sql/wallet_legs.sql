-- Reads the tables that marts.sql defines.
SELECT asset_name, asset_symbol, issuer, wallet_address, block_timestamp, transaction_hash,
       TRY_CAST(CASE WHEN outflow_units < 0 THEN '-' ELSE '' END || CAST(abs(outflow_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(outflow_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS gross_outflow, TRY_CAST(CASE WHEN inflow_units < 0 THEN '-' ELSE '' END || CAST(abs(inflow_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(inflow_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS gross_inflow
FROM wallet_legs
