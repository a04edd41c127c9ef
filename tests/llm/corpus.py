"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "en er ch ge ung keit sch ie au ü ö ä ß lich ver".split(),
    "fr": "eau é è ou oi ai ment que aux ier ç elle eux tre le".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ие ть ся".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = "score spans ids label count key node block start lang_pred fingerprint kept".split()


def words(count, seed, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(num_words, seed, lang="en"):
    return " ".join(words(num_words, seed, lang))


def table(spark, rows, schema="doc_id bigint, text string", partitions=3):
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).repartition(partitions)
    extra_columns = (
        f"'extra' as {name}" for name in COLLIDING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def make_edge_case_documents(first_id=9000):
    """Return rows with null, empty, blank, short and very long texts, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "\x00",
        "日本語 😀 İß",
        generate_text(60_000, "long"),
        "y" * 50_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (-7, generate_text(40, "repeated"))
    return [
        *rows,
        duplicate,
        duplicate,
        (2**62, "the last id"),
        (None, generate_text(40, "nameless")),
    ]


def rows_with_ids(rows):
    """Drop rows with a null ID and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def index_by_id(result):
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return {row[arrow_table.column_names[0]]: row for row in arrow_table.to_pylist()}


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while unconverged := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
