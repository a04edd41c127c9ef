import os
import random
import unicodedata
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from mailsift.llm import bpe
from mailsift.llm.tables import TOKENIZER_FILE, load_corpus_vocabulary
from tests.compare import assert_rows
from tests.llm.corpus import rows_with_ids, make_edge_case_documents, table


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))


def assert_round_trip(spark, vocabulary, reference_tokenizer, rows):
    encodings = reference_tokenizer.encode_batch(
        [text for _, text in rows_with_ids(rows)], add_special_tokens=False
    )
    expected = [
        (doc_id, encoding.ids, text)
        for (doc_id, text), encoding in zip(rows_with_ids(rows), encodings)
    ]
    assert_rows(
        bpe.decode(bpe.encode(table(spark, rows), vocabulary), vocabulary), expected
    )
    assert_rows(bpe.round_trip(table(spark, rows), vocabulary), expected)


def test_round_trips_concatenated_repeated_and_special_tokens_and_edge_cases(
    spark, vocabulary, library
):
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore").strip() for token in vocabulary.tokens]
    fragments = [
        *" \n\t\r\x1c\x85\xa0　'sA1²-=.é😀",
        "'ll",
        "'T",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = ["".join(rng.choices(tokens, k=8)) for _ in range(2000)]
    texts += ["".join(rng.choices(fragments, k=20)) for _ in range(2000)]
    texts += [
        fragment * count
        for fragment in [*"-=a0. \n", "ab", "ÃÂ"]
        for count in range(1, 140)
    ]
    assert_round_trip(
        spark, vocabulary, library, [*enumerate(texts), *make_edge_case_documents()]
    )


def test_assigned_unicode_characters_match_reference_tokenizer(
    spark, vocabulary, library
):
    excluded_categories = ("Cn", "Cs", "Co")
    assigned = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in excluded_categories
    ]
    texts = [
        "".join(f" {c}'s{c}  {c}" for c in assigned[start::50]) for start in range(50)
    ]
    assert_round_trip(spark, vocabulary, library, list(enumerate(texts)))


def test_encode_ignores_tokens_unreachable_by_merges(spark):
    a, b, c = b"abc"
    byte_tokens = [bytes([byte]) for byte in range(256)]
    merge_pairs = [*zip(range(256), range(256)), (b, c), (a, b), (257, c)]
    vocabulary = bpe.Vocabulary(
        [*byte_tokens, b"bc", b"ab", b"abc"], merge_pairs, list(range(259)), {}
    )
    assert_rows(
        bpe.encode(table(spark, [(1, "abcab")]), vocabulary), [(1, [a, 256, 257])]
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark, vocabulary, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = [
        (1, None),
        (2, []),
        (3, [64, None, -5, 99_999, 65]),
        (4, truncated_ids),
        (None, [64]),
    ]
    actual = bpe.decode(table(spark, rows, "doc_id bigint, ids array<int>"), vocabulary)
    expected = [
        (1, ""),
        (2, ""),
        (3, "ab"),
        (4, library.decode(truncated_ids)),
        (None, "a"),
    ]
    assert_rows(actual.drop("ids"), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )
