"""UTC calendar arithmetic on epoch offsets, independent of the session's time zone."""

from datetime import date

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def utc_start_of_day(day: date) -> str:
    """Return a timestamp literal for midnight UTC on the given date."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def timestamp_from_micros(micros: int | None) -> str:
    """Convert epoch microseconds to a timestamp, or ``None`` to a null timestamp."""
    return "timestamp(NULL)" if micros is None else f"timestamp_micros({micros}L)"


def add_seconds(ts: str, seconds: float) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {round(seconds * MICROS_PER_SECOND)})"


def floor_time(ts: str, seconds: int) -> str:
    """Round ``ts`` down to a multiple of ``seconds`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {seconds * MICROS_PER_SECOND}))"


def ceil_time(ts: str, seconds: int) -> str:
    """Round ``ts`` up to a multiple of ``seconds`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {seconds * MICROS_PER_SECOND}))"


def interval_number(ts: str, seconds: int) -> str:
    """Return the number of whole intervals of ``seconds`` between the epoch and ``ts``."""
    return f"floor(unix_seconds({ts}) / {seconds})"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({interval_number(ts, DAY)}))"


def utc_hour(ts: str) -> str:
    return f"(pmod(unix_seconds({ts}), {DAY}) div {HOUR})"


def format_utc_time(ts: str) -> str:
    """Format the UTC time of day as ``HH:mm:ss``."""
    parts = (
        utc_hour(ts),
        f"pmod(unix_seconds({ts}), {HOUR}) div {MINUTE}",
        f"pmod(unix_seconds({ts}), {MINUTE})",
    )
    return (
        "("
        + " || ':' || ".join(f"lpad(string({part}), 2, '0')" for part in parts)
        + ")"
    )
