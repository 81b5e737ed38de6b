"""Column-level helpers: exact amounts, address handling and UTC dates."""

from stablelens.functions.amounts import (
    AMOUNT,
    RAW,
    ZERO_ADDRESS,
    is_unreadable_whole_number,
    largest_raw_quantity,
    raw_to_units18,
    scale_to_units18,
    to_tokens,
    whole_number,
)
from stablelens.functions.dates import lookback_start, to_date_value, utc_date

__all__ = [
    "AMOUNT",
    "RAW",
    "ZERO_ADDRESS",
    "is_unreadable_whole_number",
    "largest_raw_quantity",
    "lookback_start",
    "raw_to_units18",
    "scale_to_units18",
    "to_date_value",
    "to_tokens",
    "utc_date",
    "whole_number",
]
