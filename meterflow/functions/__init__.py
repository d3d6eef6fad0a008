"""Column expressions shared by the operators (parsing, labels, draws, formats)."""

from meterflow.functions.text import (
    NUMBER_PATTERN,
    is_number_text,
    load_kw,
    load_value,
    parse_number,
    theft_label,
    trimmed_meter_id,
    zone_prefix,
)
from meterflow.functions.draws import keyed_uniform, keyed_index
from meterflow.functions.formats import short_time_text, card_time_text
from meterflow.functions.rounding import round_half_away

__all__ = [
    "NUMBER_PATTERN",
    "is_number_text",
    "load_kw",
    "load_value",
    "parse_number",
    "theft_label",
    "trimmed_meter_id",
    "zone_prefix",
    "keyed_uniform",
    "keyed_index",
    "short_time_text",
    "card_time_text",
    "round_half_away",
]
