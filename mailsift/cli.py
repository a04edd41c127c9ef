"""Triage mail on Spark. Set the master and spark.checkpoint.dir in the usual Spark settings."""

from __future__ import annotations

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailsift.functions.clock import OFFICE_ZONE, in_office_zone
from mailsift.operators.schedule import Schedule
from mailsift.operators.selection import DEFAULT_LIMIT, FetchOptions
from mailsift.plans.corrections import Corrections, store_by_verdict
from mailsift.plans.current_flags import run_by_flags
from mailsift.plans.expiry import expire
from mailsift.plans.fetch import run_fetch
from mailsift.plans.imports import import_archive_files, import_review_files
from mailsift.plans.landing import land_eml_tree, land_mailboxes
from mailsift.plans.mailbox_state import MailboxState, sync_flags
from mailsift.plans.requests import run_requests
from mailsift.plans.retriage import retriage
from mailsift.plans.retry import retry_quarantined
from mailsift.plans.schedule import run_schedule
from mailsift.queries.catalog import all_queries
from mailsift.rules import DEFAULT_RULES, RuleSet
from mailsift.sources.imap import ImapAccount, fetch_mailbox_status
from mailsift.sources.tables import SCHEMAS
from mailsift.storage import filesystem
from mailsift.storage.mail_store import MailStore
from mailsift.storage.review_folder import ReviewFolder
from mailsift.storage.scratch import materialize
from mailsift.storage.text_archive import read_text_archive, write_text_archive
from mailsift.streaming.runtime import Trigger, read_landing_stream
from mailsift.streaming.triage import ReloadableRules, start_triage

_OPTIONS = {
    "--mail": {
        "required": True,
        "help": "the mail: Parquet files, or a table landed by mailsift",
    },
    "--store": {
        "required": True,
        "help": "folder of the archive, review list and audit table",
    },
    "--rules": {"type": Path, "help": "YAML rule file (default: the built-in rules)"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "office time of the run (default: now)",
    },
    "--mailbox": {"help": "only this mailbox (default: all)"},
    "--all": {"action": "store_true", "help": "take read mail too"},
    "--since": {
        "type": date.fromisoformat,
        "help": "only mail that arrived from this date on",
    },
    "--days": {"type": int, "help": "only mail of today and this many days before"},
    "--limit": {
        "type": int,
        "default": DEFAULT_LIMIT,
        "help": "newest per mailbox; 0 for all",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "list the selection and store nothing",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day of the first runs",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day of the last runs",
    },
    "--keep-days": {
        "type": int,
        "required": True,
        "help": "days of mail to keep before today's",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: run once)"
    },
    "--table": {
        "required": True,
        "help": "Parquet files of the table that the command names",
    },
    "--refetches": {
        "help": "Parquet files of later attempts at failed fetches (default: none)"
    },
    "--ruleset": {"required": True, "help": "the ruleset to apply"},
    "--source": {
        "required": True,
        "help": "folder that holds a folder of files per mailbox",
    },
    "--mailboxes": {
        "nargs": "+",
        "default": ["INBOX"],
        "help": "mailboxes on the server",
    },
    "--to": {"required": True, "help": "output folder"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--save": {
        "help": "write the whole result as Parquet here instead of showing its start"
    },
    "name": {"help": "one of the names that the command `queries` lists"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return 0 on success, or 2 if its options or inputs are invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(args)
    except (ValueError, OSError) as error:
        print(f"mailsift: {error}", file=sys.stderr)
        return 2
    if result is not None and getattr(args, "save", None):
        result.write.parquet(args.save)
    elif result is not None:
        result.show(100, truncate=120)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="mailsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    selection_options = "--mailbox --all --since --days --limit --dry-run --run-time"

    def add_command(
        name: str, handler: Callable[[Namespace], DataFrame | None], options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("fetch", _fetch, f"--mail --store --rules {selection_options} --save")
    unread_options = "--table --refetches --limit --run-time"
    add_command(
        "fetch-unread", _fetch_unread, f"{unread_options} --mail --store --rules --save"
    )
    add_command("watch", _watch, "--mail --store --rules --every")
    add_command("requests", _process_requests, "--table --mail --store --rules --save")
    add_command(
        "schedule",
        _run_schedule,
        "--first-day --last-day --limit --mail --store --rules --save",
    )
    add_command("retry", _retry, "--table --store --rules --save")
    add_command(
        "retriage", _retriage, "--table --ruleset --mail --store --run-time --save"
    )
    add_command(
        "correct", _apply_corrections, "--table --mail --store --rules --run-time"
    )
    add_command("export", _export, "--store --to")
    add_command("expire", _expire, "--keep-days --store --run-time")
    add_command("compact", _compact, "--store")
    add_command("sync-flags", _sync_flags, "--table --mail --to")
    add_command("import-archive", _import_archive, "--source --to")
    add_command("import-review", _import_review, "--source --to")
    add_command("land-eml", _land_eml, "--source --to")
    add_command("land-imap", _land_imap, "--mailboxes --to")
    add_command("check-imap", _check_imap, "--mailboxes")
    add_command("query", _run_query, "name --data --save")
    add_command("queries", _list_queries, "")
    return parser


def _fetch(args: Namespace) -> DataFrame:
    """Triage landed mail once: by default each mailbox's 20 newest unread messages."""
    options = FetchOptions(
        run_time=args.run_time or _now(),
        mailbox=args.mailbox,
        all_mail=args.all,
        since=args.since,
        days=args.days,
        limit=args.limit,
        dry_run=args.dry_run,
    )
    result = run_fetch(
        _read_table(args.mail, "raw_mail"),
        _open_store(args),
        options,
        _load_rules(args),
    )
    return (
        result.select("mailbox", "line")
        if args.dry_run
        else result.groupBy("outcome").count()
    )


def _fetch_unread(args: Namespace) -> DataFrame:
    """Triage the newest mail that a table of flag changes leaves unread, and retry failures."""
    mail = _read_table(args.mail, "raw_mail")
    changes = _read_table(args.table, "flag_changes")
    refetches = _get_spark().createDataFrame([], SCHEMAS["mail_refetches"])
    if args.refetches:
        refetches = _read_table(args.refetches, "mail_refetches")
    run_time = args.run_time or _now()
    return run_by_flags(
        mail,
        changes,
        refetches,
        _open_store(args),
        run_time,
        args.limit,
        _load_rules(args),
    )


def _watch(args: Namespace) -> None:
    """Triage all unread mail as its files land in a folder, resuming where the last call ended."""
    get_rules = ReloadableRules(args.rules) if args.rules else lambda: DEFAULT_RULES
    stream = read_landing_stream(_get_spark(), args.mail, "raw_mail")
    trigger = Trigger(f"{args.store}/progress", args.every)
    start_triage(stream, _open_store(args), trigger, _now, get_rules).awaitTermination()


def _process_requests(args: Namespace) -> DataFrame:
    """Carry out a table of fetch requests."""
    rules = _load_rules(args)
    requests = _read_table(args.table, "fetch_requests")
    return run_requests(
        requests, _read_table(args.mail, "raw_mail"), _open_store(args), rules
    )


def _run_schedule(args: Namespace) -> DataFrame:
    """Catch up on a period's runs at 10:00, 13:00 and 16:00, in one pass over the landed mail."""
    rules = _load_rules(args)
    schedule = Schedule(args.first_day, args.last_day, limit=args.limit)
    return run_schedule(
        _read_table(args.mail, "raw_mail"), _open_store(args), schedule, rules
    )


def _retry(args: Namespace) -> DataFrame:
    """Release quarantined mail that a table of later fetch attempts has recovered."""
    return retry_quarantined(
        _open_store(args), _read_table(args.table, "mail_refetches"), _load_rules(args)
    )


def _retriage(args: Namespace) -> DataFrame:
    """Store parsed mail by one ruleset of a rule table, moving mail whose verdict changes."""
    store = _open_store(args)
    rules = _read_table(args.table, "filter_rules")
    messages = _read_table(args.mail, "messages")
    changes = retriage(messages, store, rules, args.ruleset, args.run_time or _now())
    store.publish()
    return changes


def _apply_corrections(args: Namespace) -> None:
    """Store parsed mail by its verdict, and move it to where a table of review labels puts it."""
    store = _open_store(args)
    messages = _read_table(args.mail, "messages")
    run_time = args.run_time or _now()
    store_by_verdict(messages, store, run_time, _load_rules(args))
    corrected_count = Corrections(store).apply(
        _read_table(args.table, "review_labels"), messages, run_time
    )
    store.publish()
    print(f"{corrected_count} messages corrected")


def _export(args: Namespace) -> None:
    """Write the archive as one text file per message."""
    files = _open_store(args).archive().withColumnRenamed("target", "file_name")
    print(f"{write_text_archive(files, args.to)} files written")


def _expire(args: Namespace) -> None:
    """Delete mail that is past its retention period from a store, and keep it from coming back."""
    _require_existing_path(args.store)
    expire(
        _open_store(args),
        in_office_zone(args.run_time or _now()).date(),
        args.keep_days,
    )


def _compact(args: Namespace) -> None:
    """Merge the small files of each day in a store, to keep reading it fast."""
    _open_store(args).compact()


def _sync_flags(args: Namespace) -> None:
    """Merge a table of read, unread and delete changes into the mailbox state in <to>."""
    mail = _read_table(args.mail, "raw_mail")
    changes = _read_table(args.table, "flag_changes")
    sync_flags(mail, changes, MailboxState(_get_spark(), args.to))


def _import_archive(args: Namespace) -> DataFrame:
    """Load a folder of archived text files into the table <to>/archive."""
    files = materialize(read_text_archive(_get_spark(), args.source))
    return import_archive_files(files, args.to).groupBy("status").count()


def _import_review(args: Namespace) -> DataFrame:
    """Load a folder of review CSV files into the table <to>/review, one record per message."""
    files = ReviewFolder(_get_spark(), _require_existing_path(args.source)).files()
    return import_review_files(files, args.to).groupBy("reason").count()


def _land_eml(args: Namespace) -> None:
    """Add a tree of <mailbox>/<uid>.eml files to the table <to>/raw_mail."""
    land_eml_tree(_get_spark(), args.source, args.to)


def _land_imap(args: Namespace) -> None:
    """Add new mail from the server in IMAP_HOST, IMAP_USER and IMAP_PASS to <to>/raw_mail."""
    account = ImapAccount.from_settings(os.environ)
    land_mailboxes(_get_spark(), account, args.mailboxes, args.to)


def _check_imap(args: Namespace) -> DataFrame:
    """Log in to the mail server and open the mailboxes, without fetching any mail."""
    account = ImapAccount.from_settings(os.environ)
    return fetch_mailbox_status(_get_spark(), account, args.mailboxes)


def _run_query(args: Namespace) -> DataFrame:
    """Run a ready-made job or report over a folder of tables."""
    if (query := all_queries().get(args.name)) is None:
        raise ValueError(f"no such query: {args.name}")
    return query(_get_spark(), args.data)


def _list_queries(args: Namespace) -> None:
    """List the ready-made jobs and reports."""
    for name, query in all_queries().items():
        print(f"{name:33} {query.__doc__}")


def _get_spark() -> SparkSession:
    return (
        SparkSession.builder.appName("mailsift")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _now() -> datetime:
    return datetime.now(OFFICE_ZONE).replace(microsecond=0)


def _load_rules(args: Namespace) -> RuleSet:
    return (
        RuleSet.from_yaml(args.rules.read_text("utf-8"))
        if args.rules
        else DEFAULT_RULES
    )


def _open_store(args: Namespace) -> MailStore:
    return MailStore(_get_spark(), args.store)


def _require_existing_path(path: str) -> str:
    if not filesystem.exists(_get_spark(), path):
        raise FileNotFoundError(f"no such input: {path}")
    return path


def _read_table(path: str, table_name: str) -> DataFrame:
    df = (
        _get_spark()
        .read.schema(SCHEMAS[table_name])
        .parquet(filesystem.literal(_require_existing_path(path)))
    )
    return df.select(*StructType.fromDDL(SCHEMAS[table_name]).names)
