"""Column expressions shared by the operators; all run inside the JVM."""

from tablescope.functions.scalars import (
    euclidean,
    finite,
    finite_or_null,
    interpolate_linear,
    parse_date_strict,
    parse_timestamp_strict,
    quoted,
    round_half_even,
    similarity,
)
