"""Column expressions shared by the operators: date parsing, rounding, paths, labels."""

from martlake.functions.dates import parse_mixed_date
from martlake.functions.numbers import percent_decimal, round_half_away, safe_ratio
from martlake.functions.paths import file_extension, is_absolute_path
from martlake.functions.labels import size_label

__all__ = [
    "file_extension",
    "is_absolute_path",
    "parse_mixed_date",
    "percent_decimal",
    "round_half_away",
    "safe_ratio",
    "size_label",
]
