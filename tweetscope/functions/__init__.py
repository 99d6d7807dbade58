"""Column expressions shared by every job."""

from tweetscope.functions.text import (
    hashtag_tokens,
    lower_tokens,
    tokens,
    utf16_length,
)
from tweetscope.functions.time import hour_window_start, local_hour, utc_day

__all__ = [
    "tokens",
    "lower_tokens",
    "utf16_length",
    "hashtag_tokens",
    "local_hour",
    "utc_day",
    "hour_window_start",
]
