"""UTC date and time expressions that are independent of the session time zone."""

MICROS_PER_DAY = 24 * 3600 * 10**6


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the ``bucket_seconds``-wide bucket containing ``timestamp``, counted from the epoch."""
    return f"CAST(floor(unix_seconds({timestamp}) / {bucket_seconds}) AS BIGINT)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(CAST({time_bucket(timestamp, 86400)} AS INT))"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return f"timestamp_seconds({time_bucket(timestamp, 3600)} * 3600)"
