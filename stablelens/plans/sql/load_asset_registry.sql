-- load_asset_registry: stated in plain SQL over the raw tables.
SELECT asset_name, asset_symbol, asset_type, chain, issuer, contract_address, decimals
FROM monitored_assets WHERE decimals BETWEEN 0 AND 18
