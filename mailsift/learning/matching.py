"""Exact top-k offer matching for each candidate, without scoring all pairs.

A pair must share a skill. Its score, out of 100, combines the fraction of the offer's required
skills, years of experience and preferred (`welcome`) skills that the candidate has, points for
each matching attribute, and points for how much of the requested rate the offer pays.

The search uses the threshold algorithm (Fagin et al., 2001). Offers are indexed by each skill and
skill pair, combined with each subset of their attributes. Every posting list has a lower bound on
its offers' points (`sure`) and an upper bound (`points`), which holds when the list's skills are
the rarest that a candidate shares with the offer. If the bounds are equal, the list is truncated
to its highest-paying offers.

The lower bounds set a threshold (`bar`) for each candidate. The search reads the first-page
postings that could meet that threshold, and fetches further pages only while the next posting
could still enter the top k. Pairs that miss the threshold are pruned in the task that generates
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.listings import LISTING_KEY
from mailsift.operators.skew import (
    MeasuredFrame,
    lookup_join,
    materialize_with_stats,
    top_per_group,
    with_row_number,
)
from mailsift.storage.scratch import releasing_shuffles, write_and_reread

REQUIRED_POINTS = 40
EXPERIENCE_POINTS = 15
WELCOME_POINTS = 5
RATE_POINTS = 20
ATTRIBUTE_WEIGHTS = {"domain": 8, "area": 8, "month": 4}
# Each page multiplies the scan depth of a posting list by this factor.
PAGE_GROWTH_FACTOR = 8
# Offers with more skills are indexed by single skills only, with bounds that cover the others.
MAX_PAIRED_SKILLS = 6

CANDIDATE_KEY = [f"candidate_{name}" for name in LISTING_KEY]
OFFER_KEY = [f"offer_{name}" for name in LISTING_KEY]

_PAIR_KEY = [*CANDIDATE_KEY, *OFFER_KEY]
_JOIN_KEY = ["skill", "other_skill", "facts"]
_POSTING_LIST_KEY = [*_JOIN_KEY, "years", "other_years", "sure", "points"]
_MEETS_EXPERIENCE = "years <= experience and other_years <= other_experience"
_ANY_EXPERIENCE = -1
_DIGITS = 6
# A pair joins on every subset of its matching attributes, but is scored only under the largest.
_ALL_MATCHES_IN_KEY = " and ".join(
    f"(facts.{attr} is not null or (candidate_{attr} = offer_{attr}) is not true)"
    for attr in ATTRIBUTE_WEIGHTS
)


def find_top_offers(candidates: DataFrame, offers: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` offers for each candidate, with the score and its components.

    Both inputs are `listings`. Ties are broken by higher rate, then by lower offer key. A
    candidate who shares no skill with any offer gets one row with null offer columns.
    """
    candidates = prepare_match_side(candidates, "candidate")
    offers = materialize_with_stats(
        prepare_match_side(offers, "offer"), store=_materialize
    )
    postings = _rank_postings(_build_offer_postings(offers.rows, candidates), k)
    hits = _read_first_pages(candidates, postings, k)
    top_pairs = None
    page_end = k
    while True:
        pairs = _merge_pairs(hits, page_end, top_pairs).join(
            offers.for_join(), OFFER_KEY
        )
        pruned_pairs = _prune_pairs(
            with_match_score(pairs.join(candidates, CANDIDATE_KEY)), k
        )
        materialized = materialize_with_stats(
            pruned_pairs, F.expr("any(size(unread) > 0)"), store=_materialize
        )
        top_pairs = materialized.rows.filter(F.col("position") <= k)
        if not materialized.figures[0]:
            break
        page_start = page_end + 1
        page_end = page_end * PAGE_GROWTH_FACTOR
        hits = _read_next_pages(
            materialized.rows, postings, offers, page_start, page_end
        )
    asked_rates = candidates.select(
        *CANDIDATE_KEY, F.col("candidate.rate").alias("asked_rate")
    )
    return asked_rates.join(top_pairs, CANDIDATE_KEY, "left").select(
        *CANDIDATE_KEY,
        "position",
        *OFFER_KEY,
        "score",
        "required_met",
        "experience_met",
        "welcome_met",
        *(f"same_{attr}" for attr in ATTRIBUTE_WEIGHTS),
        "asked_rate",
        F.col("offer.rate").alias("offered_rate"),
    )


def prepare_match_side(listings: DataFrame, side: str) -> DataFrame:
    """Select each listing's key and a `side` struct of its attributes and deduplicated skills."""
    max_years = "array_max(filter(skills, each -> each.skill = name).years)"
    skill_struct = f"struct(name skill, {max_years} years)"
    skills = f"transform(array_distinct(skills.skill), name -> {skill_struct})"
    welcome = "array_except(welcome, skills.skill)"
    attributes = F.struct(
        F.expr(f"{skills} skills"),
        F.expr(f"{welcome} welcome"),
        "rate",
        *ATTRIBUTE_WEIGHTS,
    )
    return listings.select(
        *(F.col(n).alias(f"{side}_{n}") for n in LISTING_KEY), attributes.alias(side)
    )


def with_match_score(pairs: DataFrame) -> DataFrame:
    """Add the `score` and its component columns to each (candidate, offer) pair."""

    def fraction_met(requirements: str, predicate: str) -> Column:
        met = f"filter({requirements}, demand -> exists(candidate.skills, own -> {predicate}))"
        return F.expr(f"coalesce(try_divide(size({met}), size({requirements})), 0d)")

    components = {
        "required_met": fraction_met("offer.skills", "own.skill = demand.skill"),
        "experience_met": fraction_met(
            "offer.skills", "own.skill = demand.skill and own.years >= demand.years"
        ),
        "welcome_met": fraction_met("offer.welcome", "own.skill = demand"),
        **{
            f"same_{attr}": F.expr(f"(candidate.{attr} = offer.{attr}) is true")
            for attr in ATTRIBUTE_WEIGHTS
        },
    }
    weights = (
        REQUIRED_POINTS,
        EXPERIENCE_POINTS,
        WELCOME_POINTS,
        *ATTRIBUTE_WEIGHTS.values(),
    )
    points = sum(
        F.col(name).cast("double") * weight for name, weight in zip(components, weights)
    )
    return pairs.withColumns(components).withColumn("score", _total_score(points))


def _materialize(rows: DataFrame) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        return write_and_reread(rows)


def _rank_postings(postings: DataFrame, k: int) -> MeasuredFrame:
    """Add each posting's `position` by descending rate, truncating equal-bound lists to `k`."""
    by_rate = [F.desc("rate"), *OFFER_KEY]
    exact = top_per_group(
        postings.filter("points = sure"), _POSTING_LIST_KEY, by_rate, k
    )
    inexact = with_row_number(
        postings.filter("points > sure"), _POSTING_LIST_KEY, by_rate
    )
    return materialize_with_stats(exact.unionByName(inexact), store=_materialize)


def _read_first_pages(
    candidates: DataFrame, postings: MeasuredFrame, k: int
) -> DataFrame:
    """Join each candidate to the first-page postings that could be in its top `k`.

    A full page has `k` offers that rank at least as high as the lower bound of its last posting,
    so that bound is a safe threshold.
    """

    def join_postings(candidates_df: DataFrame, position_filter: str) -> DataFrame:
        joined = _build_candidate_keys(candidates_df).join(
            postings.for_join().filter(position_filter), _JOIN_KEY
        )
        rates = {
            "offer": F.struct("rate"),
            "candidate": F.expr("struct(asked_rate as rate)"),
        }
        return joined.filter(_MEETS_EXPERIENCE).withColumns(rates)

    candidates = _repartition_for_fanout(candidates)
    threshold = F.min(_rank_key(_total_score(F.col("sure")))).alias("bar")
    thresholds = _materialize(
        join_postings(candidates, f"position = {k}")
        .groupBy(CANDIDATE_KEY)
        .agg(threshold)
    )
    hits = join_postings(
        candidates.join(thresholds, CANDIDATE_KEY, "left"), f"position <= {k}"
    )
    return hits.filter(_meets_threshold(_total_score(F.col("points"))))


def _read_next_pages(
    pairs: DataFrame,
    postings: MeasuredFrame,
    offers: MeasuredFrame,
    page_start: int,
    page_end: int,
) -> DataFrame:
    """Read a page of each `unread` list, keeping its last posting and any meeting the threshold."""
    page = postings.rows.filter(F.col("position").between(page_start, page_end))
    page = materialize_with_stats(
        page.join(offers.for_join(), OFFER_KEY), store=_materialize
    )
    pending_lists = pairs.select(
        *CANDIDATE_KEY,
        *_attribute_columns("candidate"),
        "candidate",
        "bar",
        F.inline("unread"),
    )
    scored = with_match_score(
        _repartition_for_fanout(pending_lists).join(page.for_join(), _POSTING_LIST_KEY)
    )
    return scored.filter(
        (F.col("position") == page_end) | _meets_threshold(F.col("score"))
    )


def _meets_threshold(score: Column) -> Column:
    return F.isnull("bar") | (_rank_key(score) <= F.col("bar"))


def _merge_pairs(
    hits: DataFrame, page_end: int, top_pairs: DataFrame | None
) -> DataFrame:
    """Union new hits with the current top pairs and deduplicate by pair.

    `unread` collects the unfinished posting lists whose current page ends at the pair's offer.
    """
    may_continue = f"position = {page_end} and points > sure"
    pending_list = F.when(F.expr(may_continue), F.struct(*_POSTING_LIST_KEY)).alias(
        "list"
    )
    pairs = hits.filter(f"{may_continue} or {_ALL_MATCHES_IN_KEY}").select(
        *_PAIR_KEY, pending_list
    )
    if top_pairs is not None:
        pairs = pairs.unionByName(top_pairs.select(_PAIR_KEY), allowMissingColumns=True)
    return (
        _repartition_for_fanout(pairs)
        .groupBy(_PAIR_KEY)
        .agg(F.collect_list("list").alias("unread"))
    )


def _prune_pairs(scored: DataFrame, k: int) -> DataFrame:
    """Keep each candidate's top `k` pairs, plus any whose `unread` lists could still beat them."""
    rank_window = Window.partitionBy(*CANDIDATE_KEY).orderBy("standing")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = F.nth_value("standing", k).over(full_window)

    def can_beat_threshold(posting_list: Column) -> Column:
        return F.isnull("bar") | (
            _rank_key(_total_score(posting_list.points)) < F.col("bar")
        )

    return (
        scored.withColumn("standing", _rank_key(F.col("score")))
        .withColumns({"position": F.row_number().over(rank_window), "bar": threshold})
        .withColumn("unread", F.filter("unread", can_beat_threshold))
        .filter(f"position <= {k} or size(unread) > 0")
        .drop("standing")
    )


def _attribute_columns(side: str) -> list[Column]:
    return [F.col(side)[attr].alias(f"{side}_{attr}") for attr in ATTRIBUTE_WEIGHTS]


def _repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition by candidate with an explicit partition count.

    Each row fans out into many pairs, so Spark's size-based partitioning would use too few tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *CANDIDATE_KEY)


def _total_score(points: Column) -> Column:
    """Add the rate component to `points`.

    It scales linearly from zero at half the requested rate to its maximum at the full rate. An
    unknown rate scores zero.
    """
    rate_ratio = F.try_divide("offer.rate", "candidate.rate")
    rate_fit = F.least(
        F.greatest(2 * F.zeroifnull(rate_ratio) - 1, F.lit(0.0)), F.lit(1.0)
    )
    return F.round(points + RATE_POINTS * rate_fit, _DIGITS)


def _rank_key(score: Column) -> Column:
    """Build an ascending sort key that puts the best offer first."""
    rate_key = F.coalesce(-F.col("offer.rate"), F.lit(1))
    return F.struct((-score).alias("score"), rate_key.alias("pay"), *OFFER_KEY)


def _build_offer_postings(offers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build a posting per offer and index key, with lower (`sure`) and upper (`points`) bounds."""
    required = f"""transform(offer.skills, each -> struct(each.skill skill, each.years asked,
        {REQUIRED_POINTS} / size(offer.skills) worth,
        {EXPERIENCE_POINTS} / size(offer.skills) extra))"""
    welcome = f"""transform(offer.welcome, each -> struct(each skill, {_ANY_EXPERIENCE} asked,
        {WELCOME_POINTS} / size(offer.welcome) worth, 0d extra))"""
    requirements = offers.select(
        *OFFER_KEY,
        "offer.rate",
        *_attribute_columns("offer"),
        F.expr(f"inline(concat({required}, {welcome}))"),
    )
    offer_cols = requirements.drop("skill", "asked", "worth", "extra").columns
    skill_counts = (
        candidates.selectExpr("explode(candidate.skills.skill) skill")
        .groupBy("skill")
        .count()
    )
    frequency_window = Window.partitionBy(*OFFER_KEY).orderBy(F.desc("count"), "skill")
    preceding_window = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    experience_variants = f"""array_distinct(array(
        struct(skill, asked years, worth + extra sure, rest),
        struct(skill, {_ANY_EXPERIENCE} years, worth sure, rest)))"""
    terms = _materialize(
        lookup_join(requirements, skill_counts, ["skill"], salt_by=OFFER_KEY)
        .withColumn(
            "rest",
            F.zeroifnull(F.sum(F.col("worth") + F.col("extra")).over(preceding_window)),
        )
        .groupBy(offer_cols)
        .agg(
            F.expr(f"flatten(collect_list({experience_variants})) as terms"),
            F.expr(f"count(*) <= {MAX_PAIRED_SKILLS} as paired"),
        )
    )
    postings = _with_attribute_subsets(
        terms.withColumn("one", F.explode("terms"))
        .withColumn("other", F.expr("explode(if(paired, terms, array(one)))"))
        .filter("one.skill < other.skill or one = other")
        .selectExpr(
            *offer_cols,
            *_skill_pair_exprs("years"),
            "one.sure + if(one = other, 0, other.sure) as sure",
            "if(paired and one = other, 0, least(one.rest, other.rest)) as rest",
        ),
        "offer",
    )
    attribute_points = (
        F.nvl2(postings.facts[attr], F.lit(weight), F.lit(0))
        for attr, weight in ATTRIBUTE_WEIGHTS.items()
    )
    lower_bound = sum(attribute_points, postings.sure)
    bounds = {
        "sure": F.round(lower_bound, 2 * _DIGITS),
        "points": F.round(lower_bound + postings.rest, 2 * _DIGITS),
    }
    return postings.withColumns(bounds).drop("rest")


def _build_candidate_keys(candidates: DataFrame) -> DataFrame:
    """Explode candidates into join keys: each skill and skill pair with each attribute subset."""
    skill_pairs = (
        candidates.select(
            "*",
            *_attribute_columns("candidate"),
            F.explode("candidate.skills").alias("one"),
        )
        .withColumn("other", F.explode("candidate.skills"))
        .filter("one.skill <= other.skill")
        .selectExpr(
            "*", "candidate.rate as asked_rate", *_skill_pair_exprs("experience")
        )
    )
    return _with_attribute_subsets(
        skill_pairs.drop("candidate", "one", "other"), "candidate"
    )


def _skill_pair_exprs(years_alias: str) -> list[str]:
    """Return SQL selecting the skill and years of `one` and `other` (equal for a single skill)."""
    skill_exprs = ["one.skill as skill", "other.skill as other_skill"]
    return [
        *skill_exprs,
        f"one.years as {years_alias}",
        f"other.years as other_{years_alias}",
    ]


def _with_attribute_subsets(rows: DataFrame, side: str) -> DataFrame:
    """Explode each row into one row per subset of its non-null attributes, in the `facts` struct."""
    for attr in ATTRIBUTE_WEIGHTS:
        rows = rows.withColumn(
            attr, F.expr(f"explode(array_distinct(array({side}_{attr}, null)))")
        )
    return rows.withColumn("facts", F.struct(*ATTRIBUTE_WEIGHTS)).drop(
        *ATTRIBUTE_WEIGHTS
    )
