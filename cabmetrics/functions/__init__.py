"""Column expressions: calendar parts, per-trip ratios, rounding, z-scores."""

from cabmetrics.functions.scalar import (above_zero, avg_speed_mph, fare_per_mile, int_div,
                                         is_finite, not_above_zero, round_ratio, round_to,
                                         time_parts, tip_percentage, zscore)

__all__ = ["above_zero", "avg_speed_mph", "fare_per_mile", "int_div", "is_finite",
           "not_above_zero", "round_ratio", "round_to", "time_parts", "tip_percentage", "zscore"]
