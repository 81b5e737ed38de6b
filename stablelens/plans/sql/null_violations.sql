-- null_violations: stated in plain SQL over the raw tables.
SELECT transaction_hash, block_timestamp, address, from_address, to_address, quantity, block_number, log_index
FROM token_transfers WHERE to_address IS NULL
