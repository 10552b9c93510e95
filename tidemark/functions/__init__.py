"""Column-to-column helpers shared by the sources and operators."""

from tidemark.functions.scalars import (
    asset_kind, epoch_day, external_id, feed_date, lenient_double, lenient_long,
    parse_business_date, sentiment_label, strip_space, ticker_from_file, utc_iso_time,
)
