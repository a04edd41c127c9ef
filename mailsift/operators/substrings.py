"""Match a very large set of terms against texts, without collecting either side to the driver.

Each term is indexed by just one of its n-grams: the one that occurs in the fewest texts. A join on
that n-gram yields a few candidate texts, and only those are searched for the term. A term with an
n-gram that occurs in no text is dropped without a search.

The n-grams are many times larger than the texts, so they are never materialized. They are generated
twice instead: once for map-side counting, and once for the join with the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.skew import MeasuredFrame, lookup_join, materialize_with_stats

# A term's n-gram size is the largest of these powers of two that does not exceed its length.
GRAM_SIZES = (1, 2, 4, 8)


def find_contained_terms(
    texts: DataFrame, key: list[str], terms: DataFrame
) -> DataFrame:
    """Return (*key, term) for each `term` and each row whose `text` contains it literally.

    `texts` must have one row per key and is read several times. Null and empty terms match nothing.
    """
    candidates = find_candidate_terms(texts, key, terms).groupBy(*key)
    with_candidates = texts.join(
        candidates.agg(F.collect_list("term").alias("terms")), key
    )
    matched_terms = F.filter("terms", lambda term: F.contains("text", term))
    return with_candidates.select(*key, F.explode(matched_terms).alias("term"))


def find_candidate_terms(
    texts: DataFrame, key: list[str], terms: DataFrame
) -> DataFrame:
    """Return (*key, term) wherever a text contains the rarest n-gram of a term.

    Every join is broadcast or salted, so an n-gram shared by most texts or terms causes no skew.
    """
    eligible_sizes = (F.when(F.length("term") >= size, size) for size in GRAM_SIZES)
    sized = (
        terms.filter("term != ''")
        .select("term", F.greatest(*eligible_sizes).alias("size"))
        .distinct()
    )
    size_bitmask = F.bit_or("size")
    term_ngrams = materialize_with_stats(
        sized.select("*", _explode_ngram_hashes(sized.term, sized["size"])),
        size_bitmask,
    )
    sizes = [size for size in GRAM_SIZES if size & (term_ngrams.figures[0] or 0)]

    by_size = texts.select(
        *key, "text", F.explode(F.lit(sizes).cast("array<int>")).alias("size")
    )
    text_ngrams = by_size.select(
        *key, _explode_ngram_hashes(by_size.text, by_size["size"])
    )
    counts = _count_texts_per_ngram(
        text_ngrams, materialize_with_stats(term_ngrams.rows.select("gram").distinct())
    )

    with_counts = lookup_join(term_ngrams.rows, counts, ["gram"], ["term"], "left")
    rarest = F.min(F.struct(F.zeroifnull("count").alias("texts"), "gram")).alias(
        "rarest"
    )
    index = with_counts.groupBy("term").agg(rarest).filter("rarest.texts > 0")
    return lookup_join(
        text_ngrams, index.select("rarest.gram", "term"), ["gram"], key
    ).drop("gram")


def _count_texts_per_ngram(
    text_ngrams: DataFrame, term_ngrams: MeasuredFrame
) -> DataFrame:
    """Count the texts containing each of `term_ngrams`. Only partial counts are shuffled."""
    if term_ngrams.is_small:
        return text_ngrams.join(term_ngrams.for_join(), "gram").groupBy("gram").count()
    return text_ngrams.groupBy("gram").count().join(term_ngrams.for_join(), "gram")


def _explode_ngram_hashes(text: Column, size: Column) -> Column:
    """Return one row per distinct hash of the text's n-grams of `size` characters."""
    ngrams = F.regexp_extract_all(text, F.format_string("(?s)(?=(.{%s})).", size), 1)
    hashes = F.transform(ngrams, lambda ngram: F.xxhash64(ngram))
    return F.explode(F.array_distinct(hashes)).alias("gram")
