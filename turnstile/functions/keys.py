"""Record keys as the old document store built them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def swipe_key(card_id, swipe_date, swipe_time) -> Column:
    """``swipe_<card>_<yyyymmdd>_<time without colons>``, joined verbatim."""
    return F.concat(F.lit("swipe_"), _c(card_id), F.lit("_"),
                    F.date_format(_c(swipe_date), "yyyyMMdd"), F.lit("_"),
                    F.replace(_c(swipe_time), F.lit(":"), F.lit("")))


def card_key(card_id) -> Column:
    """``card_<card>``."""
    return F.concat(F.lit("card_"), _c(card_id))


def poi_key(poi_name) -> Column:
    """``POI_<name>`` with every plain space (U+0020) removed; all else kept."""
    return F.concat(F.lit("POI_"), F.replace(_c(poi_name), F.lit(" "), F.lit("")))
