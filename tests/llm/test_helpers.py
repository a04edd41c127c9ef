import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from mailsift.llm.components import connected_components
from mailsift.llm.packing import count_rows, distinct_rows, look_up, pack, unpack
from mailsift.llm.words import NON_SPACE, split_words
from tests.compare import assert_rows
from tests.llm.corpus import components


@given(st.lists(st.text("aAé \n\x0b\x1c\0", max_size=12), max_size=6))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], NON_SPACE)
    decoded = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        [word.decode() for word in text.encode().lower().split()] for text in texts
    ]


@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), max_size=9),
    st.integers(0, 9),
)
def test_pack_unpack_round_trip(rows, split_index):
    matrix = np.array(rows, np.int64).reshape(-1, 2)
    bounds = np.array([0, min(split_index, len(rows)), len(rows)])
    unpacked, unpacked_bounds = unpack(pack(matrix, bounds), 2)
    assert (
        unpacked.tolist() == matrix.tolist()
        and unpacked_bounds.tolist() == bounds.tolist()
    )


def test_rows_with_large_ids_do_not_collide():
    rows = np.array(
        [[2**40, 2**40, 1], [0, 2**40, 1], [2**40, 2**40, 1], [2**24, 2**40, 1]]
    )
    distinct, inverse = distinct_rows(rows)
    assert len(distinct) == 3 and distinct[inverse].tolist() == rows.tolist()
    assert [part.tolist() for part in count_rows(rows)] == [
        distinct.tolist(),
        [1, 1, 2],
    ]
    assert look_up(rows[:2], np.array([7, 8]), rows).tolist() == [7, 8, 7, 0]


def test_connected_components_on_chain_star_and_random_graphs(spark, nothing_broadcast):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
