-- unparsed_quantities: stated in plain SQL over the raw tables.
SELECT transaction_hash, log_index, lower(address) AS token_address, quantity
FROM token_transfers
WHERE quantity IS NOT NULL AND NOT regexp_full_match(quantity, '[0-9]{1,38}')
