"""Column-level functions shared by every job."""
from claimsieve.functions.values import (
    as_double,
    as_amount,
    as_money,
    is_blank,
    is_strict_date,
    leading_date,
    money,
    strip_ws,
)

__all__ = [
    "as_double",
    "as_amount",
    "as_money",
    "is_blank",
    "is_strict_date",
    "leading_date",
    "money",
    "strip_ws",
]
