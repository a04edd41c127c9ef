"""Apply blocklists stored in a table of (rule_id, ruleset, kind, priority, term).

A list within the size limit is broadcast to the tasks, which match all its keywords in one pass
over each text (Aho-Corasick) without a shuffle. A larger list is never collected to the driver: it
is joined to the texts on each keyword's rarest n-gram instead (see `substrings`). Both strategies
return the same hits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailsift.functions.attachments import (
    blockable_files,
    file_extension,
    first_blocked_file,
)
from mailsift.functions.binding import built_once
from mailsift.functions.bodies import matching_body
from mailsift.functions.text import (
    lower_case,
    normalize,
    null_to_empty,
    build_search_text,
    string_array,
)
from mailsift.operators.skew import lookup_join
from mailsift.operators.substrings import find_contained_terms
from mailsift.operators.triage import ATTACHMENT, with_verdict
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.scratch import write_and_reread

EXTENSION, KEYWORD = "extension", "keyword"
MAX_BROADCAST_CHARACTERS = 1_000_000

# The field order makes hits sort in rule order. Rules without a priority rank after any int value.
_HIT_TYPE = pa.struct(
    [
        ("rank", pa.int64()),
        ("rule_id", pa.int64()),
        ("ruleset", pa.string()),
        ("kind", pa.string()),
        ("term", pa.string()),
    ]
)
_NO_PRIORITY = 1 << 31


def select_rules(filter_rules: DataFrame, rulesets: Sequence[str]) -> DataFrame:
    """Return (rank, rule_id, ruleset, kind, term) per rule, with the term normalized for matching.

    Rules are ordered by rank, then id. Priority is ignored for extension rules.
    """
    is_keyword = F.col("kind") == KEYWORD
    priority = F.coalesce(F.col("priority").cast("bigint"), F.lit(_NO_PRIORITY))
    return filter_rules.where(
        F.col("ruleset").isin(*rulesets) & F.col("kind").isin(EXTENSION, KEYWORD)
    ).select(
        F.when(is_keyword, priority).otherwise(0).alias("rank"),
        "rule_id",
        "ruleset",
        "kind",
        F.when(is_keyword, normalize("term"))
        .otherwise(lower_case(null_to_empty("term")))
        .alias("term"),
    )


class RuleTable:
    """The rules of one or more rulesets, applied together so that each text is read once."""

    def __init__(
        self,
        filter_rules: DataFrame,
        *rulesets: str,
        shipped_characters: int = MAX_BROADCAST_CHARACTERS,
    ):
        self.rules = select_rules(filter_rules, rulesets)
        self.shipped_characters = shipped_characters

    @cached_property
    def effective(self) -> DataFrame:
        """The rules with non-empty terms, deduplicated to the first per (ruleset, kind, term)."""
        first_rule = F.min(F.struct("rank", "rule_id")).alias("first")
        by_term = (
            self.rules.where("term != ''")
            .groupBy("ruleset", "kind", "term")
            .agg(first_rule)
        )
        return by_term.select("first.*", "ruleset", "kind", "term")

    @cached_property
    def _shipped(self) -> list[tuple] | None:
        """The effective rules in rule order, or None if they are too large to broadcast."""
        total_characters = self.rules.agg(F.sum(F.length("term"))).collect()[0][0] or 0
        if total_characters > self.shipped_characters:
            return None
        return sorted(map(tuple, self.effective.collect()))

    def with_text_hits(
        self,
        df: DataFrame,
        key: list[str],
        text: Column,
        extensions: Column | None = None,
    ) -> DataFrame:
        """Add `hits`, the effective rules that match a normalized text or an array of extensions.

        Rows with the same `key` must be exact duplicates, and may be deduplicated in the result.
        """
        empty_array = string_array([])
        extensions = (
            empty_array if extensions is None else F.coalesce(extensions, empty_array)
        )
        searchable = df.withColumns({"_text": text, "_extensions": extensions})
        if self._shipped is not None:
            result = searchable.withColumn(
                "hits", _build_scan_udf(self._shipped)("_text", "_extensions")
            )
            return result.drop("_text", "_extensions")
        hits = self._joined_hits(searchable, key)
        no_hits = F.array().cast(from_arrow_type(pa.list_(_HIT_TYPE)))
        result = df.dropDuplicates(key).join(hits, key, "left")
        return result.withColumn("hits", F.coalesce("hits", no_hits))

    def with_hits(self, messages: DataFrame) -> DataFrame:
        """Add `hits`, the effective rules that match each parsed message, in rule order."""
        return self.with_text_hits(
            messages, MESSAGE_KEY, _message_text(), _blockable_attachments().extension
        )

    def _joined_hits(self, searchable: DataFrame, key: list[str]) -> DataFrame:
        searchable = searchable.select(
            *key, F.col("_text").alias("text"), "_extensions"
        )
        searchable = write_and_reread(searchable.dropDuplicates(key))
        rules = write_and_reread(self.effective)
        keyword_terms = find_contained_terms(
            searchable, key, rules.where(rules.kind == KEYWORD)
        )
        extension_terms = searchable.select(
            *key, F.explode(F.array_distinct("_extensions"))
        )
        terms = keyword_terms.withColumn("kind", F.lit(KEYWORD))
        terms = write_and_reread(
            terms.union(extension_terms.withColumn("kind", F.lit(EXTENSION)))
        )
        return (
            lookup_join(terms, rules, ["kind", "term"], salt_by=key)
            .groupBy(*key)
            .agg(F.sort_array(F.collect_list(F.struct(*_HIT_TYPE.names))).alias("hits"))
        )


@built_once
def _message_text() -> Column:
    return build_search_text("subject", matching_body())


@built_once
def _blockable_attachments() -> Column:
    return blockable_files(F.col("nodes"))


def _build_scan_udf(rules: list[tuple]):
    """Build a UDF mapping (text, extensions) to the matching `rules`, which must be in rule order."""

    @F.arrow_udf(from_arrow_type(pa.list_(_HIT_TYPE)))
    def scan_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        import ahocorasick

        by_keyword = ahocorasick.Automaton()
        by_extension = {}
        for index, (*_, kind, term) in enumerate(rules):
            if kind == KEYWORD:
                by_keyword.add_word(term, (*by_keyword.get(term, ()), index))
            else:
                by_extension.setdefault(term, []).append(index)
        by_keyword.make_automaton()

        def find_hits(text: str, extensions: list[str]) -> list[tuple]:
            matched_indexes = {
                index
                for extension in extensions
                for index in by_extension.get(extension, ())
            }
            for _, indexes in by_keyword.iter(text) if len(by_keyword) else ():
                matched_indexes.update(indexes)
            return [rules[index] for index in sorted(matched_indexes)]

        for texts, extensions in batches:
            yield pa.array(
                map(find_hits, texts.to_pylist(), extensions.to_pylist()),
                pa.list_(_HIT_TYPE),
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter on the result.
    return scan_udf.asNondeterministic()


def filter_hits(ruleset: str, kind: str) -> Column:
    """Filter `hits` to one ruleset and kind, preserving rule order."""
    return F.filter("hits", lambda hit: (hit.ruleset == ruleset) & (hit.kind == kind))


def judge_by_hits(messages: DataFrame, ruleset: str) -> DataFrame:
    """Add `outcome` and `detail` for one ruleset to the output of `RuleTable.with_hits`."""
    blocked_file = first_blocked_file(
        _blockable_attachments(), filter_hits(ruleset, EXTENSION).term
    )
    return with_verdict(
        messages, blocked_file, F.get(filter_hits(ruleset, KEYWORD), 0).term
    )


def judge_by_ruleset(
    messages: DataFrame, filter_rules: DataFrame, ruleset: str
) -> DataFrame:
    """Add `outcome` and `detail` to parsed mail using one ruleset from the table."""
    return judge_by_hits(
        RuleTable(filter_rules, ruleset).with_hits(messages), ruleset
    ).drop("hits")


def keyword_hits(messages: DataFrame, rules: RuleTable) -> DataFrame:
    """Return (mailbox, uid, hits) with each message's keyword hits, regardless of attachments."""
    return select_distinct_messages(
        rules.with_text_hits(messages, MESSAGE_KEY, _message_text()), "hits"
    )


def screen_texts(
    df: DataFrame, key: str, text_column: str, rules: RuleTable
) -> DataFrame:
    """Return the first matching keyword rule and the match position for each row of any table."""
    normalized = df.select(key, normalize(text_column).alias("text"))
    first_hit = F.get("hits", 0)
    return rules.with_text_hits(normalized, [key], normalized.text).select(
        key,
        first_hit.isNull().alias("pass_through"),
        first_hit.rule_id.alias("rule_id"),
        first_hit.term.alias("keyword"),
        F.instr("text", first_hit.term).alias("position"),
    )


def deciding_rule() -> Column:
    """Return the extension or keyword that determined the verdict, or '' if the message passed."""
    detail = null_to_empty("detail")
    return F.when(F.col("outcome") == ATTACHMENT, file_extension(detail)).otherwise(
        detail
    )


def blocked_attachments(messages: DataFrame, rules: RuleTable) -> DataFrame:
    """Return each message's first blocked file, its extension and rule, and the blocked file count.

    `rules` must contain a single ruleset. Only file names and types are read.
    """
    extensions = rules.effective.where(F.col("kind") == EXTENSION)
    extensions = extensions.select(extensions.term.alias("extension"), "rule_id")
    files = (
        select_distinct_messages(messages, files=_blockable_attachments())
        .select(*MESSAGE_KEY, F.posexplode_outer("files").alias("idx", "file"))
        .select(*MESSAGE_KEY, "idx", "file.*")
    )
    blocked = F.when(
        F.isnotnull("rule_id"), F.struct("idx", "filename", "extension", "rule_id")
    )
    first_blocked = F.min(blocked)
    return (
        lookup_join(files, extensions, ["extension"], salt_by=MESSAGE_KEY, how="left")
        .groupBy(*MESSAGE_KEY)
        .agg(
            first_blocked.filename.alias("blocked_file"),
            first_blocked.extension.alias("extension"),
            first_blocked.rule_id.alias("rule_id"),
            F.count("rule_id").cast("int").alias("blocked_nodes"),
        )
    )
