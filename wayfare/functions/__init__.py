"""Column expressions shared by the operators: geometry, parsing and hashing."""

from wayfare.functions.geo import grid_cell, haversine_m
from wayfare.functions.hashing import key_bucket
from wayfare.functions.parsing import (
    is_plain_decimal,
    label_user_from_path,
    strip_ws,
    track_ids_from_path,
    utc_time,
)

__all__ = [
    "grid_cell",
    "haversine_m",
    "key_bucket",
    "is_plain_decimal",
    "label_user_from_path",
    "strip_ws",
    "track_ids_from_path",
    "utc_time",
]
