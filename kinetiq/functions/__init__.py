"""Column expressions shared by the operators; all run inside the JVM."""

from kinetiq.functions.bands import Band, above, at_least, at_most, band, below, between
from kinetiq.functions.numeric import (
    as_decimal,
    display_value,
    mean_of,
    nan_to_null,
    one_rm_share,
)
from kinetiq.functions.text import (
    WS,
    first_token,
    full_name,
    int_token,
    name_key,
    rest_tokens,
    squeeze_ws,
    strip_ws,
)

__all__ = [
    "Band", "above", "at_least", "at_most", "band", "below", "between",
    "as_decimal", "display_value", "mean_of", "nan_to_null", "one_rm_share",
    "first_token", "full_name", "int_token", "name_key", "rest_tokens",
    "squeeze_ws", "strip_ws", "WS",
]
