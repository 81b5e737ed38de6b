-- Reads the tables that marts.sql defines.
SELECT * FROM daily_network_share ORDER BY block_date DESC
