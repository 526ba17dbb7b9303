"""Scalar column functions of the retail and market feeds.

Every function takes and returns ``Column`` objects, so it folds into
whole-stage code generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion rates, in units of the currency per US dollar: an amount in the
# currency is divided by its rate to give dollars.
RATES_PER_DOLLAR = {"EURO": 1.09, "POUNDS": 1.2929}

# Text form of dates in JSON payloads and in written records: English month
# abbreviation, 12-hour clock, whole seconds, no zone (read as UTC).
ENGLISH_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"
# ISO form with milliseconds and a numeric offset such as -0500.
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
NEW_YORK = "America/New_York"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_card(card: Column | str) -> Column:
    """Mask a card number, keeping only its fourth dash-separated group.

    Trailing dashes are removed first; inner empty groups count.  Fewer than
    four groups give ``xxxx``; null stays null.  Masking a mask is a no-op.
    """
    card = _c(card)
    parts = F.split(F.regexp_replace(card, "-+$", ""), "-", -1)
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when(F.size(parts) < 4, F.lit("xxxx"))
            .otherwise(F.concat(F.lit("xxxx-xxxx-xxxx-"), F.get(parts, 3))))


def purchase_total(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Unit price times quantity; null if either is null."""
    return _c(price) * _c(quantity)


def reward_points(total: Column) -> Column:
    """Whole reward points: the purchase total truncated toward zero
    (null when the total is null or does not fit an int)."""
    return total.try_cast("int")


def member_name(last: Column | str = "last_name", first: Column | str = "first_name") -> Column:
    """Reward member name ``last,first``; null if either part is null."""
    return F.concat(_c(last), F.lit(","), _c(first))


def route_department(department: Column | str = "department",
                     routes: tuple[str, ...] = ("coffee", "electronics")) -> Column:
    """First route whose name equals the department ignoring case, else null.

    No trimming: `` Coffee`` and ``Electronics & Toys`` get no route.
    """
    dep = F.lower(_c(department))
    expr = F.lit(None).cast("string")
    for r in reversed(routes):
        expr = F.when(dep == F.lit(r.lower()), F.lit(r)).otherwise(expr)
    return expr


def convert_to_dollars(currency: Column | str, amount: Column | str,
                       rates: dict[str, float] | None = None) -> Column:
    """Amount in dollars: dollars pass, known currencies are divided by their
    rate and rounded half-even to cents, anything else gives null."""
    rates = RATES_PER_DOLLAR if rates is None else rates
    cur, amt = _c(currency), _c(amount)
    expr = F.when(cur == F.lit("DOLLARS"), amt)
    for code, rate in rates.items():
        expr = expr.when(cur == F.lit(code), F.bround(amt / F.lit(rate), 2))
    return expr.otherwise(F.lit(None).cast("double"))


def event_time(primary: Column | str = "transaction_ts", fallback: Column | str = "record_ts") -> Column:
    """Event time from the payload, or the record's log time when missing."""
    return F.coalesce(_c(primary), _c(fallback))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded toward negative infinity."""
    return F.unix_millis(_c(ts))


def local_time_text(ts: Column | str, zone: str = NEW_YORK,
                    pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text of a timestamp in ``zone`` (session zone must be UTC)."""
    return F.date_format(F.from_utc_timestamp(_c(ts), zone), pattern)


def parse_english_time(text: Column | str) -> Column:
    """Parse ``Mar 2, 2026 1:04:05 PM`` as UTC; null when it does not parse."""
    return F.try_to_timestamp(_c(text), F.lit(ENGLISH_TIME_FORMAT))


def parse_iso_offset_time(text: Column | str) -> Column:
    """Parse ``2026-03-01T19:31:45.900-0500``, honouring the offset."""
    return F.try_to_timestamp(_c(text), F.lit(ISO_OFFSET_FORMAT))


def format_english_time(ts: Column | str) -> Column:
    return F.date_format(_c(ts), ENGLISH_TIME_FORMAT)


def format_news_message(count: Column | str, symbol: Column | str, headline: Column | str) -> Column:
    """``<count> shares purchased <symbol> related news [<headline>]``; a
    missing headline prints ``null``."""
    return F.format_string("%d shares purchased %s related news [%s]", _c(count), _c(symbol),
                           F.coalesce(_c(headline), F.lit("null")))


def leaderboard_entry(rank: Column | str, symbol: Column | str, shares: Column | str) -> Column:
    """``<rank>)<symbol>:<shares with thousands separators> `` (trailing space); no shares print as 0."""
    return F.concat(_c(rank).cast("string"), F.lit(")"), _c(symbol), F.lit(":"),
                    F.format_number(F.coalesce(_c(shares), F.lit(0)), 0), F.lit(" "))


def upper_text(text: Column | str) -> Column:
    """Upper-case by full Unicode rules (``ß`` becomes ``SS``)."""
    return F.upper(_c(text))
