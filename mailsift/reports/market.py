"""Supply and demand reports based on offers and candidate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.learning.matching import prepare_match_side, with_match_score
from mailsift.operators.labels import CANDIDATE, OFFER
from mailsift.operators.skew import lookup_join
from mailsift.sources.tables import MESSAGE_KEY
from mailsift.storage.scratch import materialize


def skill_balance(listings: DataFrame) -> DataFrame:
    """Return offer counts, candidate counts and mean offered and asking rates per skill."""
    is_offer = F.col("kind") == OFFER
    is_candidate = F.col("kind") == CANDIDATE
    return (
        listings.select(
            "kind", "rate", F.explode(F.array_distinct("skills.skill")).alias("skill")
        )
        .groupBy("skill")
        .agg(
            F.count_if(is_offer).alias("offers"),
            F.count_if(is_candidate).alias("candidates"),
            F.avg(F.when(is_offer, F.col("rate"))).alias("mean_offered_rate"),
            F.avg(F.when(is_candidate, F.col("rate"))).alias("mean_asked_rate"),
        )
        .withColumn("offers_per_candidate", F.try_divide("offers", "candidates"))
    )


def placements_by_score(
    placements: DataFrame, listings: DataFrame, bucket_width: int = 10
) -> DataFrame:
    """Return (score_from, proposals, placed, placed_share) for proposals with a known result.

    Shows how well match scores predict placement. Each proposal is bucketed by the highest score
    among the listings in its two messages. `score_from` is null if either message has no listing.
    """
    pairs = placements.filter("result is not null")
    listings = materialize(listings)
    for side in (CANDIDATE, OFFER):
        side_listings = prepare_match_side(listings.filter(listings.kind == side), side)
        join_keys = [f"{side}_{name}" for name in MESSAGE_KEY]
        pairs = lookup_join(
            pairs, side_listings, join_keys, salt_by=["placement_id"], how="left"
        )
    max_score = F.max(
        F.when(F.isnotnull(CANDIDATE) & F.isnotnull(OFFER), F.col("score"))
    )
    return (
        with_match_score(pairs)
        .groupBy("placement_id", "result")
        .agg((F.floor(max_score / bucket_width) * bucket_width).alias("score_from"))
        .groupBy("score_from")
        .agg(
            F.count("*").alias("proposals"),
            F.expr("count_if(result = 'placed') as placed"),
        )
        .withColumn("placed_share", F.col("placed") / F.col("proposals"))
    )
