"""Load the training corpus tables and the tokenizers used to encode them."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mailsift.llm.bpe import Vocabulary
from mailsift.llm.byte_bpe import Ranks
from mailsift.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning documents if too few files to use all cores."""
    return read_table(
        spark, data_dir, name, spread=name == "documents", schema=SCHEMAS[name]
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return Vocabulary.from_file(_resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE))


def load_corpus_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the multilingual BPE ranks from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return Ranks.from_file(_resolve_tokenizer_path(tokenizer_dir, RANK_FILE))


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory) / filename
