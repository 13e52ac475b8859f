"""Column expressions shared by the operators."""

from vaultweave.functions.dates import OPEN_END, close_date, valid_at
from vaultweave.functions.keys import (
    business_key, composite_key, hash_diff, null_safe_key_columns, restore_null_safe,
)

__all__ = ["OPEN_END", "close_date", "valid_at", "business_key", "composite_key",
           "hash_diff", "null_safe_key_columns", "restore_null_safe"]
