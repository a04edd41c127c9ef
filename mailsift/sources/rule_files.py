"""Parse saved YAML rule files from rows of (config_id, mailbox, saved_at, content)."""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailsift.rules import FLAG_NAMES, InvalidRules, RuleSet

_PARSED_RULES_TYPE = pa.struct(
    [
        ("problem", pa.string()),
        ("extensions", pa.list_(pa.string())),
        ("keywords", pa.list_(pa.string())),
        *((name, pa.bool_()) for name in FLAG_NAMES),
    ]
)


def _parse_rule_file(content: str | None) -> dict:
    try:
        rules = RuleSet.from_yaml(content)
    except InvalidRules as error:
        return {"problem": str(error)}
    return {
        "extensions": rules.extensions,
        "keywords": rules.keywords,
        **asdict(rules.normalization),
    }


def parse_rule_files(files: DataFrame) -> DataFrame:
    """Parse `content` into normalized block lists and flags, reporting errors in `problem`."""

    @F.arrow_udf(from_arrow_type(_PARSED_RULES_TYPE))
    def parse_rules_udf(contents: pa.Array) -> pa.Array:
        return pa.array(map(_parse_rule_file, contents.to_pylist()), _PARSED_RULES_TYPE)

    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter on the result.
    parsed_df = files.withColumn(
        "reading", parse_rules_udf.asNondeterministic()("content")
    )
    is_valid = F.col("reading.problem").isNull().alias("valid")
    return parsed_df.select("config_id", "mailbox", "saved_at", is_valid, "reading.*")


def explode_rule_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one (config_id, mailbox, kind, priority, value) row per entry in each valid file."""

    def build_entries(kind: str, array_col: str):
        return F.transform(
            array_col,
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("priority"), value.alias("value")
            ),
        )

    entries = F.concat(
        build_entries("extension", "extensions"), build_entries("keyword", "keywords")
    )
    return parsed_df.where("valid").select("config_id", "mailbox", F.inline(entries))
