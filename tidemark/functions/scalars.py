"""Domain scalar functions, all built from Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number as written in archive files: optional sign, digits with
# an optional fraction, optional exponent.  Words such as "n/a" or "NaN" are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters Python's str.strip() removes: ASCII white space, the separators of
# Unicode category Z (U+00A0 among them), and the C0/C1 separators.
# Written with \x{..} escapes, which both Java and RE2 patterns read.
STRIP_CHARS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"

# A business date is written exactly as four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Sentiment labels: above the positive bound, below the negative bound, else neutral.
POSITIVE_BOUND = 0.15
NEGATIVE_BOUND = -0.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(_col(c), rf"^{STRIP_CHARS}+|{STRIP_CHARS}+$", "")


def lenient_double(c: Column | str) -> Column:
    """Trimmed text as a double; blank or unparseable text gives null."""
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Text parsed as a decimal number, then truncated toward zero (``12.7`` → 12)."""
    return lenient_double(c).try_cast("bigint")


def parse_business_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` calendar date, or null for anything else (``31/12/2020``, ``n/a``)."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def ticker_from_file(path: Column | str) -> Column:
    """Upper-cased file name before its first dot: ``archive/Stocks/aapl.us.txt`` → ``AAPL``."""
    name = F.substring_index(_col(path), "/", -1)
    return F.upper(F.substring_index(name, ".", 1))


def external_id(*parts: Column | str) -> Column:
    """Natural key: the parts joined by ``|``; a missing part prints as ``None``."""
    return F.concat_ws("|", *[F.coalesce(_col(p).cast("string"), F.lit("None")) for p in parts])


def sentiment_label(score: Column | str) -> Column:
    """``positive`` above 0.15, ``negative`` below −0.15, else ``neutral`` (null included)."""
    s = _col(score)
    return (F.when(s > POSITIVE_BOUND, "positive")
            .when(s < NEGATIVE_BOUND, "negative")
            .otherwise("neutral"))


def asset_kind(source: Column | str) -> Column:
    """``ETF`` for ``*_etf`` sources, ``Stock`` for ``*_stock``, otherwise ``Crypto``."""
    s = _col(source)
    return (F.when(s.endswith("_etf"), "ETF")
            .when(s.endswith("_stock"), "Stock")
            .otherwise("Crypto"))


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch time in seconds, in any session zone; null beyond the range of dates."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).try_cast("int"))


def utc_iso_time(seconds: Column | str) -> Column:
    """Epoch seconds as ``YYYY-MM-DDTHH:MM:SS+00:00``, independent of the session zone."""
    s = F.floor(_col(seconds)).cast("bigint")
    secs_of_day = s - F.floor(s / 86400) * 86400
    hh = F.lpad(F.floor(secs_of_day / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((secs_of_day % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs_of_day % 60).cast("string"), 2, "0")
    return F.concat(epoch_day(s).cast("string"), F.lit("T"), hh, F.lit(":"), mm,
                    F.lit(":"), ss, F.lit("+00:00"))


# RFC 822 times: optional day name, day, month name, year, clock, optional zone.
RFC822_PATTERN = (r"^(?:[A-Za-z]{3},\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
                  r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?(?:\s*(?:[+-][0-9]{4}|[A-Za-z]{1,5}))?$")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def feed_date(raw: Column | str, default: Column | str) -> Column:
    """Calendar date of a feed time stamp, as written (never shifted to UTC).

    An RFC 822 time gives its own day, month and year; otherwise the first
    ``YYYY-MM-DD`` in the text (this covers ISO times); otherwise ``default``.
    The result is a ``YYYY-MM-DD`` string.
    """
    text = strip_space(raw)
    day = F.regexp_extract(text, RFC822_PATTERN, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                             F.lower(F.regexp_extract(text, RFC822_PATTERN, 2)))
    year = F.regexp_extract(text, RFC822_PATTERN, 3)
    rfc = F.when(text.rlike(RFC822_PATTERN) & (month > 0),
                 F.date_format(F.try_to_date(F.concat_ws("-", year, month.cast("string"), day),
                                             "yyyy-M-d"), "yyyy-MM-dd"))
    iso = F.regexp_extract(text, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.coalesce(rfc, F.when(iso != "", iso), _col(default))
