"""Search cleaned mail, ignoring differences in character width, kana script and case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.functions.bodies import cleaned_body
from mailsift.functions.text import (
    normalize,
    count_occurrences,
    null_to_empty,
    string_array,
)
from mailsift.operators.skew import top_per_group
from mailsift.rules import FULL_NORMALIZATION
from mailsift.sources.tables import MESSAGE_KEY


def search_messages(
    messages: DataFrame, queries: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return (search, position, mailbox, uid, score) for the top `limit` matches of each query.

    A message matches if its combined subject and cleaned body contain every query term. The score
    counts term occurrences, and ties go to newer mail. All queries share one pass over the mail.
    """
    query_terms = {query: FULL_NORMALIZATION.apply(query).split() for query in queries}
    if not query_terms or not all(query_terms.values()):
        raise ValueError("give at least one search, and each at least one word")

    def score_query(text: Column, query: str) -> Column:
        terms = string_array(query_terms[query])
        occurrences = F.aggregate(
            terms, F.lit(0), lambda acc, term: acc + count_occurrences(text, term)
        )
        score = F.when(F.forall(terms, lambda term: text.contains(term)), occurrences)
        return F.struct(F.lit(query).alias("search"), score.alias("score"))

    search_text = normalize(
        F.concat(null_to_empty("subject"), F.lit(" "), cleaned_body())
    )
    results = let(
        search_text,
        lambda text: F.array(*(score_query(text, query) for query in query_terms)),
    )
    matches = (
        messages.select(*MESSAGE_KEY, "internal_ts", results.alias("results"))
        .select(*MESSAGE_KEY, "internal_ts", F.inline("results"))
        .filter("score is not null")
        .distinct()
    )
    order = [F.desc("score"), F.desc("internal_ts"), *MESSAGE_KEY]
    top_matches = top_per_group(matches, ["search"], order, limit)
    return top_matches.select("search", "position", *MESSAGE_KEY, "score")
