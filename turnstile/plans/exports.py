"""Showing and exporting results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a result by ``key`` (a top-n, not a full sort)."""
    return df.orderBy(key).limit(n)


def pass_documents(result: DataFrame) -> DataFrame:
    """(card_id, doc): each pass as a JSON object {"id", "swipes": [...]}.

    Each swipe is an object with "POI_name", "swipe_date" (yyyy-mm-dd) and
    "swipe_time" as stored; null members are written as null, not dropped.
    """
    swipes = F.transform("swipes", lambda s: F.struct(
        s["poi_name"].alias("POI_name"),
        F.date_format(s["swipe_date"], "yyyy-MM-dd").alias("swipe_date"),
        s["swipe_time"].alias("swipe_time")))
    doc = F.to_json(F.struct(F.col("card_id").alias("id"), swipes.alias("swipes")),
                    {"ignoreNullFields": "false"})
    return result.select("card_id", doc.alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write the documents as JSON-lines text files (one document per line)."""
    docs.select("doc").write.mode("errorifexists").text(path)
