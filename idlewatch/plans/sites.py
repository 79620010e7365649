"""Multi-site batch jobs over xlsx rosters and CSV ledgers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    min_by,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
)

from idlewatch.functions.text import to_csv_line
from idlewatch.operators.accounts import (
    classify_rows,
    deduplicate_managers,
    find_candidates,
)
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.messages import (
    ENVELOPE_COLUMNS,
    build_envelopes,
    filter_due_messages,
    render_messages,
    with_headers,
)
from idlewatch.operators.ordering import keep_first, number_rows, ordered_concat
from idlewatch.operators.routing import route_candidates, route_messages
from idlewatch.plans.common import save
from idlewatch.policy import DEFAULT_POLICY, KINDS, MANAGER, USER, Policy
from idlewatch.session import materialize
from idlewatch.sources.ledger_files import (
    count_entries,
    append_csv_records,
    parse_ledger_entries,
    parse_ledger_records,
    find_rejected_ledger_files,
)
from idlewatch.sources.tables import Tables
from idlewatch.sources.workbooks import OK, Workbooks

_SITE_KEYS = ("site",)
# A sheet has at most 2^20 rows. A site's workbooks are concatenated in path order.
_ROW_NUMBER_BITS = 21


def validate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a validation result for each workbook and quarantine the rejected ones."""
    workbooks = Workbooks(Tables(spark, data_dir).workbook_files(), keep_rows=False)
    save(workbooks.refused(), output_dir, "quarantine")
    return workbooks.verdicts()


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows of valid workbooks, partitioned by roster, and a list of rejected files."""
    workbooks = Workbooks(Tables(spark, data_dir).workbook_files())
    save(workbooks.refused(), output_dir, "refused")
    roster_name = when(col("kind") == USER, "users").otherwise("managers")
    rows = workbooks.rows().withColumn("roster", roster_name)
    return save(rows, output_dir, "rosters", partition_by=["roster"]).drop("roster")


def combine_site_rosters(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all sites' user workbooks into one roster, keeping the first row per account."""
    files = Tables(spark, data_dir).workbook_files().filter(col("kind") == USER)
    value_columns = ["file_path", "row_no", "correo", "ultimo_login"]
    rows = Workbooks(files).rows().select("id_usuario", *value_columns)
    accounts = (
        number_rows(rows, ["file_path", "row_no"])
        .groupBy("id_usuario")
        .agg(
            F.min("ordinal").alias("src_pos"),
            min_by(struct(*value_columns), "ordinal").alias("first"),
            count_distinct("file_path").alias("n_files"),
        )
        .select("src_pos", "id_usuario", "n_files", "first.*")
    )
    lineage_columns = ["src_pos", "id_usuario", "file_path", "row_no", "n_files"]
    roster = classify_rows(accounts, policy).select(
        *lineage_columns, "correo", "dias_inactivo", "estado"
    )
    return save(roster, output_dir, "roster")


def import_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entries of all CSV ledgers as one table, and a list of rejected files."""
    files = Tables(spark, data_dir).ledger_files()
    save(find_rejected_ledger_files(files), output_dir, "refused")
    return save(parse_ledger_entries(files), output_dir, "ledger")


def site_notification_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan each site's run from its own files, and write the outbox and the excluded sites."""
    tables = Tables(spark, data_dir)
    templates = tables.templates()
    candidates, managers, ledgers = _load_site_inputs(tables, policy, output_dir)
    routed = materialize(route_candidates(candidates, managers, ledgers, _SITE_KEYS))
    messages = with_headers(
        render_messages(routed, templates, policy, by=_SITE_KEYS), policy
    )
    return save(
        messages.select("site", *ENVELOPE_COLUMNS, "subject", "body_html"),
        output_dir,
        "outbox",
    )


def append_ledger_files(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the updated content of each site's CSV ledgers, treating all due messages as sent.

    The output includes the ``ledger_files`` columns, so it can replace the matching rows there.
    """
    tables = Tables(spark, data_dir)
    candidates, managers, ledgers = _load_site_inputs(tables, policy, output_dir)
    messages = route_messages(
        build_envelopes(candidates, managers, _SITE_KEYS), ledgers, _SITE_KEYS
    )
    new_records = ordered_concat(
        filter_due_messages(messages), ["site", "kind"], to_csv_line("recipient")
    )
    existing_files = keep_first(tables.ledger_files(), ["site", "kind"], "file_path")
    existing_text = coalesce("file_text", lit(""))
    default_path = format_string("%s/%s_ledger.csv", "site", "kind")
    updated_files = new_records.join(existing_files, ["site", "kind"], "left").select(
        coalesce("file_path", default_path).alias("file_path"),
        "site",
        "kind",
        isnull("file_path").alias("is_new"),
        count_entries(existing_text).alias("n_old"),
        col("n_pieces").alias("n_added"),
        append_csv_records(existing_text, col("text")).alias("file_text"),
    )
    return save(updated_files, output_dir, "ledger_files").drop("file_path")


def summarize_site_errors(
    workbook_results: DataFrame, rejected_ledgers: DataFrame
) -> DataFrame:
    """Return one row per site with its validation errors in ``reason`` (empty if none)."""
    files = workbook_results.select(
        "site", "kind", "verdict", lit("workbook").alias("role")
    )
    files = files.unionByName(
        rejected_ledgers.select("site", "kind", "verdict", lit("ledger").alias("role"))
    )
    error = when(
        col("verdict") != OK, format_string("%s %s: %s", "kind", "role", "verdict")
    )
    reasons = [sort_array(collect_set(error))]
    for kind in KINDS:
        n_workbooks = count_if((col("kind") == kind) & (col("role") == "workbook"))
        reasons.append(when(n_workbooks == 0, f"{kind} workbook: absent"))
    supported_files = files.filter(col("kind").isin(*KINDS))
    return supported_files.groupBy("site").agg(
        concat_ws("; ", *reasons).alias("reason")
    )


def _load_site_inputs(
    tables: Tables, policy: Policy, output_dir: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return valid sites' candidates and managers, plus ledger entries; write excluded sites."""
    workbooks = Workbooks(tables.workbook_files())
    ledgers = tables.ledger_files()
    site_errors = summarize_site_errors(
        workbooks.verdicts(), find_rejected_ledger_files(ledgers)
    )
    excluded_sites = save(
        site_errors.filter(col("reason") != ""), output_dir, "sites_left_out"
    )

    file_no = row_number().over(Window.partitionBy("site", "kind").orderBy("file_path"))
    included_files = lookup_join(
        workbooks.verdicts(), excluded_sites.select("site"), _SITE_KEYS, "left_anti"
    )
    numbered_files = included_files.select(
        "file_path", file_no.cast("bigint").alias("file_no")
    )
    rows = lookup_join(workbooks.rows(), numbered_files, ["file_path"], "inner")
    rows = rows.withColumn(
        "src_pos", shiftleft("file_no", _ROW_NUMBER_BITS) + col("row_no")
    )
    candidates = find_candidates(rows.filter(col("kind") == USER), policy, _SITE_KEYS)
    managers = deduplicate_managers(rows.filter(col("kind") == MANAGER), _SITE_KEYS)
    return candidates.drop("ultimo_login"), managers, parse_ledger_records(ledgers)
