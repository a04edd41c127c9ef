import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailsift.llm.byte_bpe import Ranks, decode, encode, pack_ids, encode_word
from mailsift.llm.pieces import PreTokenizer
from mailsift.llm.tables import load_corpus_ranks
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    rows_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PARTS = [*" \n\t\x1c\x85\xa0　'stdmlrevS1²٣-.é字😀́\x00", "  ", "'ll", "<|endoftext|>"]
BYTES = {bytes([byte]): byte for byte in range(256)}
SPLITTER = PreTokenizer()


@pytest.fixture(scope="module")
def ranks():
    return load_corpus_ranks()


def make_tiktoken_encoding(ranks):
    token_ranks = dict(ranks.of_token)
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), max_size=6))
def test_pretokenizer_matches_reference_regex(texts):
    words, offsets = SPLITTER(pa.array(["skipped", *texts])[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.encode() for word in regex.findall(PATTERN, text)] for text in texts
    ]


@pytest.mark.parametrize(
    "shared_bytes", [0, 20_000], ids=["no word shared", "some shared"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, ranks, shared_bytes):
    rng = random.Random(0)
    texts = [generate_text(200, 1, lang) for lang in SYLLABLES]
    texts += ["".join(rng.choices(PARTS, k=30)) for _ in range(200)]
    texts += [
        "-" * 3001,
        "ab" * 2000 + "a",
        " " * 999 + "x",
        "".join(rng.choices("ACGT", k=9000)),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = decode(encode(table(spark, rows), ranks, shared_bytes), ranks)
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert_rows(
        actual,
        [
            (doc_id, reference_encode(text), text.encode())
            for doc_id, text in rows_with_ids(rows)
        ],
    )


def test_every_token_encodes_to_its_own_rank(spark, ranks):
    tokens = pa.table(
        {"word": list(ranks.of_token), "rank": list(ranks.of_token.values())}
    )
    df = spark.createDataFrame(tokens).repartition(4)
    df = df.select("rank", encode_word(F.col("word"), ranks).alias("ids"))
    assert_rows(df, [(rank, [rank]) for rank in ranks.of_token.values()])


def test_merges_apply_by_rank_then_left_to_right(spark):
    merges = [b"bc", b"aa", b"ab", b"abc", b"aaa", b"aaaa", b"cab", b"bcbc"]
    ranks = Ranks.of(BYTES | {token: 300 + i for i, token in enumerate(merges)})
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabc", k=rng.randint(1, 12))) for _ in range(500)]
    expected = enumerate(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert_rows(encode(table(spark, enumerate(texts)), ranks), expected)


def test_handles_invalid_utf8_and_unknown_ids(spark):
    ranks = Ranks.of(BYTES)
    invalid_utf8_df = spark.sql("select 1 as doc_id, string(x'61ff') as text")
    assert_rows(encode(invalid_utf8_df, ranks), [(1, list("a�".encode()))])
    rows = [(1, None), (2, []), (3, [255, None, -1, 256, 0])]
    decoded = decode(table(spark, rows, "doc_id bigint, ids array<int>"), ranks)
    assert_rows(
        decoded.select("bytes", pack_ids(F.col("ids"), ranks)),
        [(b"", b""), (b"", b""), (b"\xff\0", b"\xff\0\0\0\0\0\0\0")],
    )


@pytest.mark.parametrize(
    "wrong", [{b"a": 0}, BYTES | {b"ab": 0}, BYTES | {b"abc": 256}]
)
def test_rejects_invalid_ranks(wrong):
    with pytest.raises(ValueError):
        Ranks.of(wrong)


def test_empty_input_returns_no_rows(spark):
    assert encode(table(spark, []), Ranks.of(BYTES)).collect() == []
