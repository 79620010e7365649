"""Message outputs: digests, paginated digests, CSV reports, MIME emails and dispatch queues."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_add

from idlewatch.functions.dates import local_time
from idlewatch.functions.html import manager_display_name
from idlewatch.functions.text import to_csv_line, mail_host
from idlewatch.operators.accounts import deduplicate_managers, find_candidates
from idlewatch.operators.digests import (
    count_team_members,
    aggregate_team_pages,
    aggregate_teams,
    filter_team_members,
)
from idlewatch.operators.messages import (
    ENVELOPE_COLUMNS,
    with_dispatch_order,
    filter_due_messages,
    pack_messages,
    page_columns,
    render_messages,
    with_headers,
)
from idlewatch.operators.ordering import ordered_concat
from idlewatch.operators.routing import filter_unnotified
from idlewatch.plans.common import get_planned_messages, get_routed_candidates, save
from idlewatch.policy import DEFAULT_PAGE_SIZE, DEFAULT_POLICY, MANAGER, Policy
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables

REPORT_COLUMNS = ("id_usuario", "nombre", "correo", "dias_inactivo", "estado")
DEFAULT_DISPATCH_START = time(9, 30)


def manager_digests(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate each manager's idle accounts into a count and HTML table rows."""
    tables = Tables(spark, data_dir)
    teams = aggregate_teams(find_candidates(tables.users(), policy))
    return _join_manager_contacts(teams, tables, "n_usuarios", "filas_html")


def unnotified_managers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List managers who have idle accounts and whose address is not in the manager ledger."""
    tables = Tables(spark, data_dir)
    teams = count_team_members(find_candidates(tables.users(), policy))
    managers = _join_manager_contacts(teams, tables, "n_usuarios")
    return filter_unnotified(managers, tables.ledger(MANAGER), "correo_jefatura")


def paged_digests(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Paginate each manager's digest table so that it can be emailed regardless of team size."""
    candidates = find_candidates(Tables(spark, data_dir).users(), policy)
    return aggregate_team_pages(candidates, policy.page_size or DEFAULT_PAGE_SIZE)


def manager_report_attachments(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each manager's idle accounts as a CSV report, for ``fetch_report`` to look up."""
    members = filter_team_members(
        find_candidates(Tables(spark, data_dir).users(), policy)
    )
    reports = ordered_concat(
        members, ["id_jefatura"], to_csv_line(*REPORT_COLUMNS)
    ).select(
        "id_jefatura",
        col("n_pieces").alias("n_usuarios"),
        concat(lit(",".join(REPORT_COLUMNS) + "\n"), "text").alias("report_csv"),
    )
    return save(reports.sortWithinPartitions("id_jefatura"), output_dir, "reports")


def fetch_report(
    spark: SparkSession, output_dir: str, manager_id: int | str
) -> str | None:
    """Return a manager's stored CSV report, or None if there is none.

    The files are sorted by id, so predicate pushdown skips nearly all Parquet pages.
    """
    reports = spark.read.parquet(f"{output_dir}/reports")
    report = reports.filter(col("id_jefatura") == manager_id).first()
    return report.report_csv if report else None


def escaped_messages(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Render the due messages with roster text escaped to prevent HTML injection."""
    messages = _render_due_messages(Tables(spark, data_dir), policy, escape=True)
    return messages.select(*ENVELOPE_COLUMNS, "body_html", *page_columns(policy))


def mime_messages(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the due messages as MIME emails; rows with unsafe addresses are left unserialized."""
    tables = Tables(spark, data_dir)
    banner = tables.banner()
    messages = with_headers(
        _render_due_messages(tables, policy, escape=False), policy, banner is not None
    )
    columns = [*ENVELOPE_COLUMNS, "packed", "has_banner", "eml", *page_columns(policy)]
    return save(pack_messages(messages, banner).select(*columns), output_dir, "mails")


def dispatch_order(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
    starts_at: time = DEFAULT_DISPATCH_START,
    pause_seconds: int = 1,
) -> DataFrame:
    """Write the due messages in dispatch order, each with its earliest send time.

    Reading the output files in filename order yields the messages by ascending ``seq``.
    """
    due_messages = filter_due_messages(
        get_planned_messages(Tables(spark, data_dir), policy)
    )
    not_before = _earliest_send_time(policy.run_date, starts_at, pause_seconds)
    return save(
        with_dispatch_order(due_messages).select("seq", *ENVELOPE_COLUMNS, not_before),
        output_dir,
        "dispatch",
    )


def dispatch_by_host(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
    starts_at: time = DEFAULT_DISPATCH_START,
    pause_seconds: int = 1,
) -> DataFrame:
    """Write one rate-limited queue of due messages per mail host, for parallel mailers.

    A single queue with a one-second pause is capped at 86,400 messages a day. Per-host queues
    respect the same rate limit for every host, and take only as long as the largest queue.
    """
    due_messages = filter_due_messages(
        get_planned_messages(Tables(spark, data_dir), policy)
    )
    queues = with_dispatch_order(
        due_messages.withColumn("mail_host", mail_host("recipient")), ["mail_host"]
    )
    not_before = _earliest_send_time(policy.run_date, starts_at, pause_seconds)
    return save(
        queues.select("mail_host", "seq", *ENVELOPE_COLUMNS, not_before),
        output_dir,
        "queues",
    )


def _join_manager_contacts(
    teams: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    """Add the manager's display name and email address to each team.

    Both sides have one row per manager and are already partitioned by the join key, so the join
    needs no extra shuffle.
    """
    return teams.join(
        deduplicate_managers(tables.managers()), "id_jefatura", "left"
    ).select(
        "id_jefatura",
        manager_display_name(col("nombre_jefatura"), col("id_jefatura")).alias(
            "nombre_jefatura"
        ),
        "correo_jefatura",
        *columns,
    )


def _render_due_messages(tables: Tables, policy: Policy, escape: bool) -> DataFrame:
    templates = tables.templates()
    routed_candidates = materialize(
        get_routed_candidates(tables, policy).drop("ultimo_login")
    )
    return render_messages(routed_candidates, templates, policy, escape=escape)


def _earliest_send_time(run_date: date, starts_at: time, pause_seconds: int) -> Column:
    start_ts = local_time(datetime.combine(run_date, starts_at))
    return timestamp_add("SECOND", (col("seq") - 1) * pause_seconds, start_ts).alias(
        "not_before"
    )
