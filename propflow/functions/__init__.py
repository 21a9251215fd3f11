"""Column expressions shared by the operators (all built-in Spark functions)."""

from propflow.functions.parsing import (
    batch_time_from_name,
    iso_datetime,
    ntz,
    unreadable_time,
    whole_price,
)
from propflow.functions.ordering import order_key, pick_one

__all__ = [
    "batch_time_from_name",
    "iso_datetime",
    "ntz",
    "order_key",
    "pick_one",
    "unreadable_time",
    "whole_price",
]
