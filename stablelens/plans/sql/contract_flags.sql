-- Reads the tables that marts.sql defines.
SELECT * FROM contract_flags
