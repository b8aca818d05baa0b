"""Sequences of attractions that many passes visit in the same order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.times import second_of_day
from turnstile.sources.warehouse import Warehouse

#: Least share of all passes that take a route, as one in so many.
ONE_IN = 200


#: Visits in a row of a stored sequence; longer histories go on in further rows.
BLOCK = 64


def visit_sequences(swipes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Distinct sequences of visits and how many passes have them: (pass, block, visits, pass_count).

    A sequence is a list of instants, each with the attractions swiped at it. Swipes
    without a pass, an attraction or a real time of day are left out. A history of more than
    ``block`` instants is cut into numbered blocks of its ``pass``; both are null for all others.
    """
    timed = swipes.withColumn("second", second_of_day("swipe_time")).where("card_id is not null and poi_name is not null and second is not null")
    instants = timed.groupBy("card_id", "swipe_date", "second").agg(F.array_sort(F.collect_set("poi_name")).alias("here"))
    number = F.row_number().over(Window.partitionBy("card_id").orderBy("swipe_date", "second")) - 1
    order = F.array_sort(F.collect_list(F.struct("swipe_date", "second", "here")))
    blocks = instants.withColumn("block", F.floor(number / block)).groupBy("card_id", "block").agg(order["here"].alias("visits"))
    goes_on = F.max("block").over(Window.partitionBy("card_id")) > 0
    return blocks.withColumn("long", goes_on).groupBy(
        F.when(F.col("long"), F.col("card_id")).alias("pass"), F.when(F.col("long"), F.col("block")).alias("block"), "visits").agg(F.count(F.lit(1)).alias("pass_count"))


def _next_blocks(blocks: DataFrame) -> DataFrame:
    """For each block of a long history and each stop that comes after it, the first later block with the stop."""
    stops = blocks.select("pass", "block", F.explode(F.array_distinct(F.flatten("visits"))).alias("stop"))
    before = F.coalesce(F.lag("block").over(Window.partitionBy("pass", "stop").orderBy("block")), F.lit(0))
    spans = stops.select("pass", "stop", F.col("block").alias("next"), before.alias("before")).where("next > before")
    return spans.select("pass", "stop", "next", F.explode(F.sequence("before", F.col("next") - 1)).alias("block"))


def _after(visits: str, stop: Column) -> Column:
    """The visits after the first one at ``stop``."""
    reached = F.array_position(F.transform(visits, lambda here: F.array_contains(here, stop)), True).cast("int")
    return F.slice(visits, reached + 1, F.size(visits))


def frequent_routes(swipes: DataFrame, warehouse: Warehouse, one_in: int = ONE_IN, block: int = BLOCK) -> DataFrame:
    """Routes of two or more attractions taken by at least one in ``one_in`` passes: (route, pass_count).

    Routes grow stop by stop. What a pass did after the earliest visits that make up a route
    is all that decides how the route can go on. So passes with equal remains are counted
    together, and only routes that are frequent grow further: adding stops never wins passes.
    Of a long history a route keeps only the rest of the block it has reached; a stop that
    comes later is looked up, so the size of a row does not depend on the history.
    Every length is stored before the next, so a lost executor repeats one length at most.
    """
    warehouse.replace(visit_sequences(swipes, block), "routes/sequences")
    sequences = warehouse.read("routes/sequences")
    blocks = sequences.where("pass is not null").select("pass", "block", "visits")
    warehouse.replace(_next_blocks(blocks), "routes/next_blocks")
    later = warehouse.read("routes/next_blocks")
    starts = sequences.where("pass is null or block = 0")
    least = int(starts.agg(F.ceil(F.sum("pass_count") / one_in)).first()[0] or 1)
    state = ["route", "rest", "pass", "block"]
    grown = starts.select(F.array().cast("array<string>").alias("route"), F.col("visits").alias("rest"), "pass", "block", "pass_count")
    found, stops = [], 0
    while True:
        stops += 1
        longer = F.concat("route", F.array("stop")).alias("route")
        near = grown.withColumn("stop", F.explode(F.array_distinct(F.flatten("rest")))).select(
            longer, _after("rest", F.col("stop")).alias("rest"), "pass", "block", "pass_count")
        far = grown.join(later, ["pass", "block"]).where(~F.array_contains(F.flatten("rest"), F.col("stop"))).select(
            longer, F.lit(None).cast("array<array<string>>").alias("rest"), "pass", F.col("next").alias("block"), "pass_count")
        warehouse.replace(near.unionByName(far).groupBy(*state).agg(F.sum("pass_count").alias("pass_count")), f"routes/options_{stops}")
        options = warehouse.read(f"routes/options_{stops}")
        warehouse.replace(options.groupBy("route").agg(F.sum("pass_count").alias("pass_count")).where(F.col("pass_count") >= least), f"routes/found_{stops}")
        routes = warehouse.read(f"routes/found_{stops}")
        if stops > 1:
            found.append(routes)
        if routes.isEmpty():
            break
        kept = options.where("pass is not null or size(rest) > 0").join(routes.select("route"), "route", "left_semi")
        entered = kept.where("rest is null").drop("rest").join(blocks, ["pass", "block"]).withColumn("rest", _after("visits", F.element_at("route", -1)))
        grown = kept.where("rest is not null").unionByName(entered.drop("visits"))
    out = found[0] if found else routes
    for routes in found[1:]:
        out = out.unionByName(routes)
    return out
