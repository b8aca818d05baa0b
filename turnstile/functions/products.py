"""Pass product text to pass type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pass types, in the order they are looked for in the product text.
PASS_TYPES = ["24", "48", "72"]


def pass_hours(product: Column | str) -> Column:
    """The first of '24', '48', '72' (tried in that order) found anywhere in the text.

    ``promo48-1224`` gives '24' because '24' is tried first. Null when the
    text contains none of them, or is null.
    """
    product = F.col(product) if isinstance(product, str) else product
    expr = None
    for hours in PASS_TYPES:
        cond = product.contains(hours)
        expr = F.when(cond, F.lit(hours)) if expr is None else expr.when(cond, F.lit(hours))
    return expr
