"""End-to-end CLI tests, from ingesting .eml files to exporting cleaned text."""

import pytest

from mailsift.cli import main
from tests.sample_tables import make_raw_message

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main(list(map(str, args)))


def test_land_fetch_compact_and_export(tmp_path, capsys):
    (tmp_path / "eml" / "INBOX").mkdir(parents=True)
    for uid, body in ((1, "Java案件\n-- \nsignature"), (2, "ｽｷﾙｼｰﾄ")):
        (tmp_path / "eml" / "INBOX" / f"{uid}.eml").write_bytes(
            make_raw_message(uid, body)[4]
        )
    (tmp_path / "rules.yml").write_text(
        "keywords: {blocklist: [すきるしーと]}", "utf-8"
    )
    store_args = ["--store", tmp_path / "store"]
    fetch_args = [
        "fetch",
        "--mail",
        tmp_path / "raw_mail",
        "--rules",
        tmp_path / "rules.yml",
        *store_args,
    ]

    assert run("land-eml", "--source", tmp_path / "eml", "--to", tmp_path) == 0
    assert run(*fetch_args, "--dry-run", "--limit", 1) == 0
    assert (
        "[DRY] 2025-09-01 09:00:00 UID=2 From=a@x.example Subj=s"
        in capsys.readouterr().out
    )
    assert (
        run(*fetch_args)
        == run("compact", *store_args)
        == run("export", *store_args, "--to", tmp_path / "out")
        == 0
    )

    [exported_file] = (tmp_path / "out" / "INBOX").iterdir()
    assert exported_file.name == "20250901_090000_UID1.txt"
    assert exported_file.read_text("utf-8").endswith("-\nJava案件\n")
    review_csv = tmp_path / "store" / "review" / "INBOX" / "excluded_20250901.csv"
    assert review_csv.read_text("utf-8").endswith("keyword,スキルシート\n")

    capsys.readouterr()
    assert (
        run("import-archive", "--source", tmp_path / "out", "--to", tmp_path / "again")
        == 0
    )
    assert (
        run(
            "import-review",
            "--source",
            review_csv.parents[1],
            "--to",
            tmp_path / "again",
        )
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|current|1|" in stdout and "|keyword|1|" in stdout


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "sync-flags --table {}/flag_changes.parquet --mail {}/raw_mail.parquet --to",
            "state",
        ),
        (
            "schedule --first-day 2025-09-01 --last-day 2025-09-02 --mail {}/raw_mail.parquet"
            " --store",
            "audit",
        ),
        (
            "retriage --ruleset current --table {}/filter_rules.parquet --mail {}/messages.parquet"
            " --store",
            "audit",
        ),
    ],
    ids=["sync-flags", "schedule", "retriage"],
)
def test_table_commands_write_parquet_output(odd, tmp_path, command, written):
    assert run(*(arg.format(odd.folder) for arg in command.split()), tmp_path) == 0
    assert list((tmp_path / written).rglob("*.parquet"))
