"""Tests for dataset storage, named files and the review directory."""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mailsift.plans.landing import land_eml_tree
from mailsift.sources.eml import write_eml_tree
from mailsift.storage.dataset import Dataset, partition_by_columns, partition_by_day
from mailsift.storage.scratch import new_temp_path
from tests.compare import assert_rows, get_file_mtimes
from tests.sample_tables import MAILBOXES, office_datetime, make_df, make_raw_message
from tests.stops import stopped_overwrite

HEADER = "logged_at,uid,date,from,subject,reason,detail\r\n"
EDGE_CASE_MAILBOXES = [
    *MAILBOXES,
    "/",
    "..",
    "/etc//x/",
    "a%2Fb%-",
    "c:*?[x]",
    "INBOX/1.eml",
    "長" * 150,
]


def make_colour_df(spark, *rows):
    return make_df(spark, "id int, colour string", rows)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "a [b] c")
    return Dataset(
        spark, path, "id int, colour string", ["id"], partition_by_columns("colour")
    )


def test_upserts_move_rows_between_partitions(spark, table):
    assert_rows(table.read(), [])
    table.append(make_colour_df(spark, (1, "red"), (2, "red")))
    table.upsert(
        make_colour_df(spark, (2, "blue"), (3, None)),
        instead_of=make_colour_df(spark, (2, "red")),
    )
    table.upsert(
        make_colour_df(spark, (2, "green")),
        instead_of=make_colour_df(spark, (2, "blue")),
    )
    table.insert_new(make_colour_df(spark, (1, "ignored"), (4, "red")))
    expected = [(1, "red"), (2, "green"), (3, None), (4, "red")]
    assert_rows(table.read(), expected)
    assert_rows(
        table.read(["colour=red", "colour=blue", "colour=x"]), [(1, "red"), (4, "red")]
    )
    green_mtimes = get_file_mtimes(f"{table.path}/colour=green")
    table.compact()
    assert len(table.read(["colour=red"]).inputFiles()) == 1
    assert get_file_mtimes(f"{table.path}/colour=green") == green_mtimes
    assert_rows(table.read(), expected)
    table.delete(F.col("id") > 2)
    assert_rows(table.read(), expected[:2])
    assert not get_file_mtimes(f"{table.path}/_staged")


def test_failure_before_overwrite_leaves_table_unchanged(spark, table):
    table.append(make_colour_df(spark, (1, "red")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            make_colour_df(spark, (1, "blue")).withColumn(
                "id", F.raise_error(F.lit("stopped"))
            )
        )
    assert_rows(table.read(), [(1, "red")])
    # Simulate the next write crashing and leaving a truncated rewrite manifest.
    Path(table.path, "_rewrite.json").write_text('{"staged": "_sta')
    assert_rows(table.read(), [(1, "red")])
    table.upsert(make_colour_df(spark, (2, "red")))
    assert_rows(table.read(), [(1, "red"), (2, "red")])


def test_interrupted_overwrite_does_not_lose_or_duplicate_rows(spark, table):
    table.append(
        make_colour_df(spark, (1, "red"), (2, "red"), (3, "blue"), (4, "green"))
    )
    expected = [(1, "blue"), (2, "red"), (3, "blue"), (4, "green")]
    with stopped_overwrite(table, done="colour = 'blue'", lost="colour=red"):
        table.upsert(
            make_colour_df(spark, (1, "blue")),
            instead_of=make_colour_df(spark, (1, "red")),
        )
    assert_rows(table.read(), expected)
    table.append(make_colour_df(spark, (5, "red")))
    parquet_df = spark.read.parquet(table.path.replace("[b]", "?b?"))
    assert_rows(parquet_df, [*expected, (5, "red")])


def test_upsert_and_read_touch_only_relevant_day_partitions(spark, tmp_path):
    schema = "id int, at timestamp, step int"
    start = office_datetime(2025, 9, 1)
    table = Dataset(spark, str(tmp_path), schema, ["id"], partition_by_day("at"))
    table.append(
        make_df(spark, schema, [(n, start + timedelta(n), 0) for n in range(7)])
    )
    mtimes_before = get_file_mtimes(tmp_path)
    table.upsert(make_df(spark, schema, [(5, start + timedelta(5), 1)]))
    changed = mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    assert {file.parent.name for file, _ in changed} - {tmp_path.name} == {
        "day=2025-09-06"
    }

    recent_df = table.read(table.days_between("2025-09-06"))
    assert_rows(recent_df.select("id", "step"), [(5, 1), (6, 0)])
    assert len(recent_df.inputFiles()) == 2


def test_replace_rejects_unpartitioned_dataset(spark, tmp_path):
    table = Dataset(spark, str(tmp_path), "id int, colour string", ["id"])
    table.append(make_colour_df(spark, (1, "red")))
    with pytest.raises(ValueError, match="no partitions"):
        table.replace(make_colour_df(spark, (2, "blue")))


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_eml_ingestion_preserves_bytes_and_is_idempotent(spark, tmp_path):
    eml_dir = tmp_path / "tree"
    output_dir = tmp_path / "landed"
    messages = [
        make_raw_message(2**40 + n, mailbox=name)
        for n, name in enumerate(EDGE_CASE_MAILBOXES)
    ]
    write_eml_tree(
        make_df(spark, "raw_mail", [*messages, messages[0], make_raw_message(5, None)]),
        str(eml_dir),
    )
    (eml_dir / "by hand" / "100%").mkdir(parents=True)
    for name in ("7.eml", "007.eml", "draft.eml", "notes.txt"):
        (eml_dir / "by hand" / "100%" / name).write_bytes(b"\xff\x00")
    mtimes_before = {path: path.stat().st_mtime_ns for path in eml_dir.rglob("*")}
    for _ in range(2):
        landed_df = land_eml_tree(spark, str(eml_dir), str(output_dir)).read()
    expected = [(*row[:3], row[4]) for row in messages] + [
        ("by hand/100%", 7, False, b"\xff\x00")
    ]
    assert_rows(landed_df.drop("internal_ts"), expected)
    unrecognized_files_df = spark.read.parquet(str(output_dir / "stray_files"))
    assert_rows(unrecognized_files_df.select("name"), [("draft.eml",), ("notes.txt",)])
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in eml_dir.rglob("*")
    }


def make_rejections(spark, uids, subject=""):
    schema = """mailbox string, uid bigint, logged_at timestamp_ntz, sent_at timestamp_ntz,
        sender string, subject string, outcome string, detail string"""
    timestamps = datetime(2025, 9, 2), datetime(2025, 9, 1, 8)
    return make_df(
        spark,
        schema,
        [("m", uid, *timestamps, None, subject, "keyword", "x") for uid in uids],
    )
