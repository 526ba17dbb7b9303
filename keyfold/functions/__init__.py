"""Column expressions shared by the jobs; all run inside the JVM (no Python UDFs)."""

from keyfold.functions.scalars import (
    RATES_PER_DOLLAR, convert_to_dollars, epoch_millis, event_time, format_english_time,
    format_news_message, leaderboard_entry, local_time_text, mask_card, member_name,
    parse_english_time, parse_iso_offset_time, purchase_total, reward_points, route_department,
    upper_text,
)

__all__ = [
    "RATES_PER_DOLLAR", "convert_to_dollars", "epoch_millis", "event_time", "format_english_time",
    "format_news_message", "leaderboard_entry", "local_time_text", "mask_card", "member_name",
    "parse_english_time", "parse_iso_offset_time", "purchase_total", "reward_points",
    "route_department", "upper_text",
]
