"""Column expressions shared by batch and streaming operators."""

from tidings.functions.time import (
    APPLE_EPOCH_OFFSET,
    Lookback,
    cutoff_date_ns,
    cutoff_seconds,
    local_text,
    parse_lookback,
    to_instant,
    unix_seconds,
)
from tidings.functions.text import (
    DEFAULT_KEYWORDS,
    fold_ascii,
    keyword_match,
    keyword_pattern,
    normalize_sender,
    parse_keywords,
)
from tidings.functions.render import alert_text, digest_text, json_payload, report_block

__all__ = [
    "APPLE_EPOCH_OFFSET", "Lookback", "cutoff_date_ns", "cutoff_seconds", "local_text",
    "parse_lookback", "to_instant", "unix_seconds", "DEFAULT_KEYWORDS", "fold_ascii",
    "keyword_match", "keyword_pattern", "normalize_sender", "parse_keywords",
    "alert_text", "digest_text", "json_payload", "report_block",
]
