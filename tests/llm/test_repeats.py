import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.llm import queries
from mailsift.llm.frames import select_texts
from mailsift.llm.repeats import remove_repeats, repeat_groups
from mailsift.llm.suffix_array import build_suffix_array, find_maximal_repeats
from mailsift.llm.suffix_shards import shard_windows
from tests.compare import assert_rows
from tests.llm.corpus import (
    rows_with_ids,
    make_edge_case_documents,
    generate_text,
    table,
)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows_with_ids(rows))):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            [m.span() for m in re.finditer(b"\1+", removal_mask)],
            remaining,
        )
    return [results[doc_id] for doc_id, _ in rows_with_ids(rows)]


def brute_force_maximal_repeats(strings, min_length):
    """Return (length, sorted occurrences) for each maximal repeat.

    A repeat is maximal if both its left and right contexts vary across occurrences.
    """
    occurrences_by_substring = defaultdict(set)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                occurrences_by_substring[string[start:end]].add((string_index, start))

    def context_varies(occurrences, offset):
        neighbors = {
            strings[n][pos + offset] if 0 <= pos + offset < len(strings[n]) else -1 - n
            for n, pos in occurrences
        }
        return len(neighbors) > 1

    return [
        (len(substring), sorted(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if context_varies(occurrences, -1)
        and context_varies(occurrences, len(substring))
    ]


def brute_force_groups(texts, min_length):
    return [
        (*occurrences[0], length, len(occurrences), *occurrence)
        for length, occurrences in brute_force_maximal_repeats(
            [text.encode() for text in texts], min_length
        )
        for occurrence in occurrences
    ]


def explode_occurrences(documents_df, *args, **kwargs):
    """Compute repeat groups and explode them to one row per occurrence."""
    groups_df = repeat_groups(documents_df, *args, **kwargs)
    start_expr = (
        "explode(transform(sequence(0, count - 1), n -> start + n * period)) as start"
    )
    return groups_df.selectExpr(
        *groups_df.drop("start", "period", "count").columns, start_expr
    )


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=2, max_size=9), min_size=1, max_size=5))
def test_finds_all_maximal_repeats_and_occurrences(strings):
    expected = brute_force_maximal_repeats(strings, 2)
    suffixes = build_suffix_array(pa.array(strings), np.zeros(len(strings), bool), 2)
    actual = [
        (
            length,
            sorted(
                zip(
                    suffixes.string[indices].tolist(), suffixes.offset[indices].tolist()
                )
            ),
        )
        for repeats in find_maximal_repeats(suffixes, 2)
        for length, indices in zip(
            repeats.lengths, np.split(repeats.suffixes, repeats.bounds[1:-1])
        )
    ]
    assert sorted(actual) == sorted(expected)


def test_removal_handles_shared_passages_duplicates_overlaps_and_edge_cases(spark):
    passage = generate_text(80, "passage", "fr")
    line = generate_text(40, "line").encode()[:100].decode()
    texts = [
        f"{generate_text(30, n)} {passage[n:]} {generate_text(9, -n)}"
        for n in range(20)
    ]
    texts += [
        line,
        f"1{line}1",
        f"2{line[:99]}2",
        passage * 3,
        "ab" * 300,
        "é" * 99,
        "è" + "é" * 60,
    ]
    texts += [generate_text(200, "copy")] * 4 + [
        generate_text(200, "copy").replace("ing ", "X ")
    ]
    rows = [
        *zip(random.Random(0).sample(range(99), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    assert_rows(remove_repeats(table(spark, rows)).drop("text"), brute_force(rows, 100))


@pytest.mark.parametrize(
    ("length", "shard_size"), [(1, 5), (13, 1000), (13, 2), (30, 3)]
)
def test_removal_matches_brute_force_with_skewed_shards(
    spark, tiny_batches, length, shard_size
):
    rng = random.Random(length)
    parts = ["a", "b", "\0", "é", "a frequent line of text"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(60)]
    result_df = remove_repeats(table(spark, rows), length, shard_size)
    assert_rows(result_df.drop("text"), brute_force(rows, length))


def test_line_shared_by_all_documents_does_not_skew_shards(spark, nothing_broadcast):
    rows = [
        (
            n,
            f"{generate_text(20, n)} {generate_text(12, 'line')} {generate_text(20, -n)}",
        )
        for n in range(1, 200)
    ]
    shards = shard_windows(select_texts(table(spark, rows)), 100, shard_size=20)
    assert (
        max(row["count"] for row in shards.distinct.groupBy("shard").count().collect())
        <= 20
    )


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(150, "passage")
    rows = [(n, f"{str(n) * n}{passage}{n}") for n in (5, 3, 8)]
    rows += [
        (9, f"{passage}#{passage}"),
        (9, f"{passage}#{passage}"),
        (1, None),
        (2, generate_text(99, 2)),
    ]
    positions = [(3, 3), (5, 5), (8, 8), (9, 0), (9, len(passage) + 1)]
    assert_rows(
        explode_occurrences(table(spark, rows)),
        [(3, 3, len(passage), 5, *pos) for pos in positions],
    )


def test_nested_repeat_does_not_split_enclosing_passage(spark):
    passage = generate_text(600, "passage")
    rows = [(1, f"1{passage}1"), (2, f"22{passage}2"), (3, f"3{passage[500:1700]}3")]
    passage_rows = [(1, 1, len(passage), 2, *pos) for pos in [(1, 1), (2, 2)]]
    nested_rows = [(1, 501, 1200, 3, *pos) for pos in [(1, 501), (2, 502), (3, 1)]]
    assert_rows(explode_occurrences(table(spark, rows)), passage_rows + nested_rows)


def test_intermediate_broadcasts_do_not_accumulate_in_query_plan(spark, capsys):
    texts = [f"{n} a shared line {n * 37 % 11}{n}" for n in range(8)] + ["#" * 30]
    result_df = explode_occurrences(table(spark, enumerate(texts)), 8, shard_size=4)
    assert_rows(result_df, brute_force_groups(texts, 8))
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_groups_match_brute_force(spark, tiny_batches):
    rng = random.Random(0)
    parts = ["a", "b", "\0", "é", "a line"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(50)]
    texts += [*texts[:5], "ab" * 25, "a" * 12]
    result_df = explode_occurrences(table(spark, enumerate(texts)), 4, shard_size=30)
    assert_rows(result_df, brute_force_groups(texts, 4))


def periodic_texts():
    rng = random.Random(1)
    units = ["a", "ab", "aab", "aabaa", "é", "\0", "a line\n", "aaaaaab"]

    def generate_run():
        return (rng.choice(units) * 40)[rng.randrange(3) : rng.randrange(45)]

    texts = [
        rng.choice(["", "x", "b"]).join(generate_run() for _ in range(n % 4))
        for n in range(60)
    ]
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 200:
        previous, fibonacci = fibonacci, fibonacci + previous
    return [
        *texts,
        *texts[:6],
        fibonacci,
        "a line\n" * 30,
        "x" + "aaaaaab" * 25 + "aax",
    ]


def test_groups_match_brute_force_on_periodic_texts(spark):
    texts = periodic_texts()
    assert_rows(
        explode_occurrences(table(spark, enumerate(texts)), 4),
        brute_force_groups(texts, 4),
    )


def test_salted_joins_handle_separator_shared_by_all_documents(
    spark, nothing_broadcast
):
    texts = [f"{n % 3}{'=' * (6 + n % 9)}{n % 5}." for n in range(120)]
    assert_rows(
        explode_occurrences(table(spark, enumerate(texts)), 4),
        brute_force_groups(texts, 4),
    )


def test_row_count_is_linear_in_run_length(spark):
    run_length = 50_000
    line = generate_text(30, "line") + "\n"
    line_count = 3000
    rows = [
        (1, "#" * run_length),
        (2, f"<{'=' * run_length}> {generate_text(50, 2)}"),
        (3, line * line_count),
    ]
    groups = repeat_groups(table(spark, rows)).toPandas()
    for doc_id, start in [(1, 0), (2, 1)]:
        assert sorted(
            groups[groups.doc_id == doc_id].itertuples(index=False, name=None)
        ) == [
            (
                doc_id,
                start,
                length,
                run_length - length + 1,
                doc_id,
                start,
                1,
                run_length - length + 1,
            )
            for length in range(100, run_length)
        ]
    line_groups = groups[groups.doc_id == 3]
    assert len(line_groups) < 10 * line_count
    assert line_groups.groupby("length")["count"].sum().to_dict() == {
        len(line.encode()) * n: line_count - n + 1 for n in range(1, line_count)
    }


def test_removed_byte_count_matches_coverage_of_duplicate_occurrences(
    spark, sample_dir
):
    groups_df = queries.repeated_passage_groups(spark, str(sample_dir))
    occurrences_df = groups_df.selectExpr("*", "explode(sequence(0, count - 1)) as n")
    duplicates_df = occurrences_df.withColumn(
        "start", occurrences_df.start + occurrences_df.n * occurrences_df.period
    )
    duplicates_df = duplicates_df.where(
        "doc_id != first_doc_id or start != first_start"
    )
    covered_bytes, max_end = Counter(), Counter()
    for doc_id, start, length in sorted(
        duplicates_df.groupBy("doc_id", "start").max("length").collect()
    ):
        covered_bytes[doc_id] += max(start + length - max(start, max_end[doc_id]), 0)
        max_end[doc_id] = max(max_end[doc_id], start + length)
    removed_df = queries.repeated_passage_removal(spark, str(sample_dir)).where(
        "n_removed > 0"
    )
    assert covered_bytes
    assert_rows(removed_df.select("doc_id", "n_removed"), covered_bytes.items())


def test_groups_for_long_duplicate_and_character_run(spark):
    long_text = generate_text(20_000, "copied")
    run_length = 300
    rows = [
        (1, long_text),
        (2, long_text),
        (3, "#" * run_length),
        (4, ""),
        (5, None),
        (None, long_text),
    ]
    expected = [(1, 0, len(long_text), 2, doc_id, 0) for doc_id in (1, 2)]
    for length in range(100, run_length):
        starts = range(run_length - length + 1)
        expected += [(3, 0, length, len(starts), 3, start) for start in starts]
    assert_rows(explode_occurrences(table(spark, rows)), expected)


def test_split_multibyte_character_becomes_replacement_character(spark):
    result_df = remove_repeats(table(spark, [(1, "abcé"), (2, "abcè")]), min_length=4)
    assert_rows(result_df.select("doc_id", "text"), [(1, "abcé"), (2, "�")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
    assert repeat_groups(table(spark, [])).collect() == []
