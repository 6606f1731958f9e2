"""Column-level functions (pure Spark expressions, no Python UDFs)."""

from paddock.functions.columns import (
    combine_date_time,
    full_name,
    lap_time_ms,
    position_score,
    snake_case,
    stop_duration_ms,
)
