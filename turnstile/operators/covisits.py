"""Passes swiped at two attractions, and co-visit counts for every pair.

All of these start from one pre-aggregate, the span of each pass at each
attraction: its first and last swipe instant there. A pass qualifies for
attractions (A, B) when it has a swipe at both whose instants differ; that
holds exactly when it has swipes at both and its swipes at A and B cover at
least two distinct instants, i.e. min(first) != max(last) over the two
spans. So no pair of swipes is ever enumerated, and a pass with a huge
number of swipes is reduced to one row per attraction before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.nesting import CARD_ELEMENT, sorted_list


def instant() -> Column:
    """A swipe's instant: (swipe_date, swipe_time)."""
    return F.struct("swipe_date", "swipe_time")


def card_poi_spans(swipes: DataFrame) -> DataFrame:
    """One row per (card_id, poi_name) with its first and last swipe instant."""
    return swipes.groupBy("card_id", "poi_name").agg(
        F.min(instant()).alias("first"), F.max(instant()).alias("last"))


def _qualifies(has_a: Column, has_b: Column, first: Column, last: Column) -> Column:
    # Instants compare as values: two instants are the same only if both
    # date and time are equal (null-safe).
    return has_a & has_b & ~first.eqNullSafe(last)


def cards_at_both(spans: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """``card_id`` of every pass qualifying for attractions ``poi_a`` and ``poi_b``."""
    a, b = F.lit(poi_a), F.lit(poi_b)
    per_card = (spans.where(F.col("poi_name").isin(poi_a, poi_b))
                .groupBy("card_id")
                .agg(F.bool_or(F.col("poi_name") == a).alias("has_a"),
                     F.bool_or(F.col("poi_name") == b).alias("has_b"),
                     F.min("first").alias("first"), F.max("last").alias("last")))
    return per_card.where(_qualifies(F.col("has_a"), F.col("has_b"), F.col("first"),
                                     F.col("last"))).select("card_id")


def card_histories(swipes: DataFrame, card_ids: DataFrame) -> DataFrame:
    """(card_id, swipes) for the given passes: all their swipes, sorted.

    ``card_ids`` may repeat ids; a null id is an id like any other. The id is
    wrapped in a struct, which is never null itself, so that the join and the
    grouping share one key and the swipes are shuffled at most once.
    """
    ids = card_ids.select(F.struct("card_id").alias("pass")).distinct()
    chosen = swipes.withColumn("pass", F.struct("card_id")).join(ids, "pass", "left_semi")
    return (chosen.groupBy("pass").agg(sorted_list(CARD_ELEMENT).alias("swipes"))
            .select("pass.card_id", "swipes"))


def histories_per_question(swipes: DataFrame, questions: DataFrame) -> DataFrame:
    """(question_id, card_id, swipes) of the passes qualifying for each question's (poi_a, poi_b).

    The swipes are moved once, by pass. Spans, qualifying pairs of attractions and
    histories all come from what lies there; only the questions are broadcast. Each pair
    is looked for once, however many questions ask for it, and each history is built once.
    """
    # Structs are never null themselves. A null test of an id or name would be pushed
    # below the shuffle on one side only, and the two sides would no longer share it.
    moved = swipes.select(F.struct("card_id").alias("pass"), *CARD_ELEMENT).repartition("pass")
    spans = moved.groupBy("pass", F.struct("poi_name").alias("poi")).agg(F.min(instant()).alias("first"), F.max(instant()).alias("last"))
    pairs = questions.select("poi_a", "poi_b").distinct()
    side = lambda name: F.struct(F.struct(F.col(name).alias("poi_name")).alias("poi"), F.lit(name == "poi_a").alias("is_a"))
    sides = pairs.select(F.struct("poi_a", "poi_b").alias("pair"), F.explode(F.array(side("poi_a"), side("poi_b"))).alias("side")).select("pair", "side.*")
    at_both = spans.join(F.broadcast(sides), "poi").groupBy("pass", "pair").agg(
        F.bool_or("is_a").alias("has_a"), F.bool_or(~F.col("is_a")).alias("has_b"), F.min("first").alias("first"), F.max("last").alias("last")) \
        .where(_qualifies(F.col("has_a"), F.col("has_b"), F.col("first"), F.col("last")))
    asked = at_both.groupBy("pass").agg(F.collect_list("pair").alias("pairs"))
    histories = moved.join(asked, "pass").groupBy("pass").agg(sorted_list(CARD_ELEMENT).alias("swipes"), F.first("pairs").alias("pairs"))
    return (histories.select("pass.card_id", "swipes", F.explode("pairs").alias("pair")).select("card_id", "swipes", "pair.*")
            .join(F.broadcast(questions.select("question_id", "poi_a", "poi_b")), ["poi_a", "poi_b"]).select("question_id", "card_id", "swipes"))


def cards_listed_at_both(lookup: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """``card_id`` of every pass that ``lookup`` (poi_name, card_id) lists at both attractions."""
    listed = lookup.where(F.col("poi_name").isin(poi_a, poi_b)).groupBy("card_id").agg(
        F.bool_or(F.col("poi_name") == poi_a).alias("a"), F.bool_or(F.col("poi_name") == poi_b).alias("b"))
    return listed.where("a and b").select("card_id")


def pair_covisits(spans: DataFrame) -> DataFrame:
    """(poi_a, poi_b, card_count) for every attraction pair with poi_a <= poi_b.

    card_count is the number of passes qualifying for the pair. Each pass is
    summarised by its signature: the sorted list of (attraction, tag) where
    tag is null when the pass has two or more instants there, and otherwise
    names the group of its single-instant attractions that share that one
    instant (two attractions of one such group never qualify together).
    Passes are first counted per signature, and pairs are expanded once per
    distinct signature, never per pass or per swipe.
    """
    named = spans.where(F.col("poi_name").isNotNull())
    single = F.col("first").eqNullSafe(F.col("last"))
    same_instant = Window.partitionBy("card_id", "first")
    tagged = named.withColumn(
        "tag", F.when(single, F.min(F.when(single, F.col("poi_name"))).over(same_instant)))
    signatures = (tagged.groupBy("card_id")
                  .agg(F.array_sort(F.collect_list(F.struct("poi_name", "tag"))).alias("sig"))
                  .groupBy("sig").agg(F.count(F.lit(1)).alias("n_cards")))
    pairs = signatures.select("n_cards", F.explode(F.expr("""
        flatten(transform(sequence(1, size(sig)), i ->
          transform(sequence(i, size(sig)), j -> named_struct(
            'poi_a', sig[i - 1].poi_name,
            'poi_b', sig[j - 1].poi_name,
            'ok', CASE WHEN i = j THEN sig[i - 1].tag IS NULL
                       ELSE NOT coalesce(sig[i - 1].tag = sig[j - 1].tag, false) END))))
    """)).alias("p"))
    return (pairs.where("p.ok")
            .groupBy(F.col("p.poi_a").alias("poi_a"), F.col("p.poi_b").alias("poi_b"))
            .agg(F.sum("n_cards").cast("bigint").alias("card_count")))
