"""Column-level building blocks: lenient casts, tokenising, geography."""

from tessera.functions.columns import (
    blank_to_null,
    epoch_millis,
    in_box,
    lenient_int,
    lenient_long,
    parse_duration,
    trimmed_decimal,
    us_date,
    valid_coordinates,
)
from tessera.functions.text import split_lines, split_tokens, tag_list

__all__ = [
    "blank_to_null",
    "epoch_millis",
    "in_box",
    "lenient_int",
    "lenient_long",
    "parse_duration",
    "trimmed_decimal",
    "us_date",
    "valid_coordinates",
    "split_lines",
    "split_tokens",
    "tag_list",
]
