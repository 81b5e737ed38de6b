"""Spark-native monitor of stablecoin activity on Ethereum.

Raw blocks, transactions, receipts, token transfers and accounts, plus a
registry of tracked assets, become four daily marts (network activity, asset
flows, network share and wallet activity), holder balances, rankings, KPIs,
data checks, CSV exports and an analyst brief. Everything runs as Spark
DataFrame jobs; token amounts stay exact to 18 decimal places.
"""

__version__ = "0.1.0"
