"""Find idle accounts, queue the mail to their owners and managers, and record who was told."""

import argparse
import hashlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from idlewatch.catalog import all_jobs
from idlewatch.policy import KINDS, MANAGER, USER, Policy
from idlewatch.runs import commit_receipts, pack_run, plan_run, report_run
from idlewatch.session import build_session
from idlewatch.sources.ledgers import scan_ledger, write_ledger_csv
from idlewatch.sources.mail import (
    load_builtin_templates,
    read_banner_file,
    read_template_file,
)
from idlewatch.sources.receipts import scan_receipts
from idlewatch.sources.rosters import scan_roster
from idlewatch.sources.state import RunState
from idlewatch.sources.stored import write_table

_DIRECTORY_OPTIONS = ("state_dir", "output_dir", "model_dir")
_SUFFIXES = ("csv", "xlsx", "json", "jsonl")
_FORMAT_HELP = "default: by file suffix, else parquet"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, print an error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _plan(args: argparse.Namespace) -> None:
    """write the outbox of a run"""
    policy, state = _policy(args), _state(args)
    spark = state.spark
    templates = load_builtin_templates()
    for kind, path in ((USER, args.user_template), (MANAGER, args.manager_template)):
        if path:
            templates[kind] = read_template_file(spark, path)
    users, managers = (
        scan_roster(
            spark, path, kind, args.format or _infer_format(path), args.text_ids
        )
        for kind, path in ((USER, args.users), (MANAGER, args.managers))
    )
    image = read_banner_file(spark, args.banner) if args.banner else None
    plan_run(
        users,
        managers,
        state,
        policy,
        templates=templates,
        banner=image,
        escape=args.escape,
    )
    _print_counts(report_run(state, policy.run_date))
    print("outbox:", *state.outbox(policy.run_date).folders())


def _pack(args: argparse.Namespace) -> None:
    """write the outbox of a planned run as complete mails"""
    state = _state(args)
    mail_counts = dict(
        pack_run(state, args.run_date).groupBy("packed").count().collect()
    )
    print(
        f"{mail_counts.get(True, 0)} packed, {mail_counts.get(False, 0)} with an unsafe address"
    )
    print(f"mails: {state.mails(args.run_date).folders()[0]}")


def _commit(args: argparse.Namespace) -> None:
    """record the receipts of a planned run"""
    state = _state(args)
    receipts = scan_receipts(
        state.spark, args.receipts, args.format or _infer_format(args.receipts)
    )
    commit_receipts(state, args.run_date, receipts)
    _print_counts(report_run(state, args.run_date))


def _status(args: argparse.Namespace) -> None:
    """count the messages of each planned run by outcome"""
    state = _state(args)
    for run_date in state.planned_runs():
        print(f"run of {run_date}")
        _print_counts(report_run(state, run_date))


def _import_ledger(args: argparse.Namespace) -> None:
    """copy a ledger into the state folder, once per path"""
    state = _state(args)
    entries = scan_ledger(
        state.spark, args.path, args.kind, args.format or _infer_format(args.path)
    )
    if entries.isEmpty():
        raise FileNotFoundError(f"no ledger entries at {args.path}")
    label = f"import-{hashlib.sha256(args.path.encode()).hexdigest()[:16]}"
    state.import_ledger(args.kind, entries, label)
    print(f"{state.ledger(args.kind).read().count()} entries in the {args.kind} ledger")


def _export_ledger(args: argparse.Namespace) -> None:
    """write a stored ledger to a new folder of CSV files"""
    write_ledger_csv(_state(args).ledger(args.kind).read(), args.path)


def _list_jobs(args: argparse.Namespace) -> None:
    """list the jobs over a data folder"""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """run one job over a data folder"""
    job = all_jobs().get(args.name)
    if job is None:
        raise ValueError(f"there is no job {args.name!r}; 'idlewatch jobs' lists them")
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name) for name in _DIRECTORY_OPTIONS if getattr(args, name)
    }
    if unsupported := [name for name in options if name not in job_params]:
        raise ValueError(f"{args.name} takes no --{unsupported[0].replace('_', '-')}")
    if "policy" in job_params:
        options["policy"] = _policy(args)
    result = job(build_session(), args.data_dir, **options)
    if args.result:
        print(f"{write_table(result, args.result).count()} rows in {args.result}")
    else:
        result.show()


def _state(args: argparse.Namespace) -> RunState:
    return RunState(build_session(), args.state_dir)


def _policy(args: argparse.Namespace) -> Policy:
    overrides = {field.name: getattr(args, field.name) for field in fields(Policy)}
    overrides["extra_login_formats"] = tuple(args.extra_login_formats)
    return Policy(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _infer_format(path: str) -> str:
    suffix = path.rpartition(".")[2].lower()
    return suffix if suffix in _SUFFIXES else "parquet"


def _print_counts(report: DataFrame) -> None:
    for kind, outcome, count in sorted(
        report.groupBy("kind", "outcome").count().collect()
    ):
        print(f"{kind} {outcome}: {count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="idlewatch", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    policy_parser = _build_policy_parser()
    state_parser = argparse.ArgumentParser(add_help=False)
    state_parser.add_argument(
        "--state-dir", required=True, help="where ledgers and runs are kept"
    )

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    plan = add_command("plan", _plan, state_parser, policy_parser)
    plan.add_argument(
        "--users", required=True, help="the account sheet: a file, folder or glob"
    )
    plan.add_argument("--managers", required=True, help="the manager sheet")
    plan.add_argument("--format", choices=("parquet", "csv", "xlsx"), help=_FORMAT_HELP)
    plan.add_argument(
        "--text-ids", action="store_true", help="read the ids of CSV sheets as text"
    )
    plan.add_argument(
        "--user-template", help="an HTML file; default: the built-in notice"
    )
    plan.add_argument(
        "--manager-template", help="an HTML file; default: the built-in digest"
    )
    plan.add_argument(
        "--banner", help="a PNG file to show in the messages, if it exists"
    )
    plan.add_argument(
        "--no-escape",
        dest="escape",
        action="store_false",
        help="let markup in names through",
    )

    pack = add_command("pack", _pack, state_parser)
    commit = add_command("commit", _commit, state_parser)
    for run_parser in (pack, commit):
        run_parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    commit.add_argument("--receipts", required=True, help="the mailer's receipts")
    commit.add_argument("--format", choices=("parquet", "json"), help=_FORMAT_HELP)

    add_command("status", _status, state_parser)
    import_parser = add_command("import-ledger", _import_ledger, state_parser)
    for ledger_parser in (
        import_parser,
        add_command("export-ledger", _export_ledger, state_parser),
    ):
        ledger_parser.add_argument("kind", choices=KINDS)
        ledger_parser.add_argument("path")
    import_parser.add_argument(
        "--format", choices=("parquet", "csv"), help=_FORMAT_HELP
    )

    add_command("jobs", _list_jobs)
    job = add_command("job", _run_job, policy_parser)
    job.add_argument("name")
    job.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    job.add_argument(
        "--result", help="write the result here as Parquet; default: show some rows"
    )
    for name in _DIRECTORY_OPTIONS:
        job.add_argument(
            f"--{name.replace('_', '-')}", help="for jobs that keep such a folder"
        )
    return parser


def _build_policy_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    for name in ("inactive_days", "deactivated_days", "grace_days", "no_login_days"):
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(flag, type=int, help=f"default: {getattr(Policy, name)}")
    parser.add_argument("--sender", help=f"default: {Policy.sender}")
    parser.add_argument(
        "--page-size", type=int, help="the most accounts in one mail of a digest"
    )
    parser.add_argument(
        "--max-unreadable-share",
        type=float,
        help="refuse a roster with more unreadable logins",
    )
    parser.add_argument(
        "--hold-days",
        type=int,
        help="retry messages that have had no answer for more days",
    )
    parser.add_argument(
        "--login-format",
        dest="extra_login_formats",
        action="append",
        default=[],
        metavar="PATTERN",
        help="a further Spark datetime pattern for logins; may be repeated",
    )
    return parser
