"""Formatting of session IDs and scores for the dashboard."""

# Display conventions of the dashboard page.
SHORT_ID_LENGTH = 12
ELLIPSIS = "..."
NOT_AVAILABLE = "N/A"


def _format_fixed_point(value: str, scale: int) -> str:
    """Format with exactly ``scale`` decimals, rounding half to even. A value that rounds to 0 keeps its sign."""
    return f"if({value} < 0, '-', '') || string(bround(abs({value}), {scale}))"


def format_short_id(text: str) -> str:
    return f"substr({text}, 1, {SHORT_ID_LENGTH}) || '{ELLIPSIS}'"


def format_percent(probability: str) -> str:
    """Format a decimal probability as a percentage, e.g. ``7.0%``. Zero and null are shown as missing."""
    percent = _format_fixed_point(f"{probability} * 100", 1)
    return f"if({probability} <> 0, {percent} || '%', '{NOT_AVAILABLE}')"


def format_two_decimals(value: str) -> str:
    return f"coalesce({_format_fixed_point(value, 2)}, '{NOT_AVAILABLE}')"
