"""Column expressions used by the jobs; all run inside the JVM."""

from turnstile.functions.dates import parse_day_month_year
from turnstile.functions.products import pass_hours
from turnstile.functions.keys import card_key, poi_key, swipe_key

__all__ = ["parse_day_month_year", "pass_hours", "card_key", "poi_key", "swipe_key",
           ]
