import corpus_pipeline
from mailsift.llm.tables import SCHEMAS
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = generate_text(30, "item")
    texts = {n: generate_text(200, n, "de" if n % 2 else "en") for n in range(40)}
    texts[40] = generate_text(50_000, "long")
    clean_texts = dict(texts)
    texts |= {50: None, 51: "", 52: "1 2 3", 60: texts[2], 62: texts[40] + " more"}
    # The email address is synthetic test data.
    texts |= {
        70: f"{generate_text(90, 70)} {benchmark_text}",
        80: f"{generate_text(90, 80)} someone@example.org",
    }
    rows = [
        (n, text, "de" if n % 2 else "en", None, len(text or ""))
        for n, text in texts.items()
    ]
    rows += [
        rows[4],
        (None, generate_text(50, "nameless"), "en", "a", 1),
        (90, texts[6], None, None, None),
    ]
    write(spark, tmp_path, benchmark=[(1, benchmark_text)])

    docs = input_docs = table(spark, rows, SCHEMAS["documents"])
    remaining_ids = {*texts, 90}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{50, 51, 52}, {60, 62, 90}, {70}, set()]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids

    clean_texts[80] = f"{generate_text(90, 80)} [EMAIL]"
    assert_rows(
        docs.select("doc_id", "n_chars"),
        [(n, len(text)) for n, text in clean_texts.items()],
    )
    tokenized = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_rows(
        tokenized.filter("n_tokens > 90").select("doc_id", "text"), clean_texts.items()
    )


def test_end_to_end_drops_unknown_languages_and_masks_only_sensitive_data(
    spark, tmp_path
):
    langs = {n: "de" if n % 2 else "en" for n in range(1100)}
    texts = {n: generate_text(60, n, lang) for n, lang in langs.items()}
    # The email addresses, token and keyboard gibberish are synthetic test data.
    rows = [
        (n, text + f" p{n}@example.org" * (n < 50), langs[n])
        for n, text in texts.items()
    ]
    rows.append((2000, f'{generate_text(60, 2000)} token = "made-up-0000"', "en"))
    unknown_texts = [
        "今日は雨なので、家で本を読みます。",
        generate_text(60, 0, "ru"),
        "asdf qwrtp zxcvb jklm",
    ]
    rows += [(n, text, None) for n, text in enumerate(unknown_texts, 3000)]
    documents = [(*row, "web", len(row[1])) for row in rows]
    write(
        spark, tmp_path, documents=documents, benchmark=[(1, generate_text(30, "item"))]
    )

    expected = {n: text + " [EMAIL]" * (n < 50) for n, text in texts.items()}
    expected[2000] = f'{generate_text(60, 2000)} token = "[SECRET]"'
    actual = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(actual.select("doc_id", "text"), expected.items())


def test_language_filter_keeps_all_documents_when_corpus_is_unlabelled(spark):
    docs = table(spark, [(1, "word", None, None, 4)], SCHEMAS["documents"])
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 1


def test_masking_preserves_null_texts_and_duplicate_rows(spark):
    # The IP address is synthetic test data.
    rows = [
        (1, None),
        (2, "at 192.0.2.1"),
        (2, "at 192.0.2.1"),
        (3, "at home"),
        (None, "at"),
    ]
    masked = corpus_pipeline.mask_personal_data(spark, table(spark, rows), "")
    expected = [(1, None), (2, "at [IP]"), (2, "at [IP]"), (3, "at home")]
    assert_rows(masked.select("doc_id", "text"), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write(spark, tmp_path, documents=[], benchmark=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
