"""Streaming jobs that ingest rosters incrementally, as rows or as whole workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from idlewatch.functions.status import count_column_name, is_idle
from idlewatch.operators.accounts import (
    attach_manager,
    classify_rows,
    deduplicate_managers,
)
from idlewatch.operators.routing import DUE, route_notices
from idlewatch.policy import DEFAULT_POLICY, STATUSES, USER, Policy
from idlewatch.session import materialize
from idlewatch.sources.site_files import read_empty_workbooks
from idlewatch.sources.stored import KeyedTable, StoredTable
from idlewatch.sources.tables import Tables
from idlewatch.sources.workbooks import OK, Workbooks
from idlewatch.streaming.feeds import has_workbook_table, read_feed, read_workbook_feed
from idlewatch.streaming.job import StreamJob

_ACCOUNTS_SCHEMA = """id_usuario BIGINT, src_pos BIGINT, correo STRING, ultimo_login STRING,
    id_jefatura BIGINT"""
_NOTICES_SCHEMA = """id_usuario BIGINT, notice STRUCT<src_pos BIGINT, id_usuario BIGINT, recipient STRING,
    dias_inactivo INT, estado STRING, nombre_jefatura STRING>"""
_FILE_COUNTS_SCHEMA = """file_path STRING, site STRING, verdict STRING, n_rows BIGINT, n_activo BIGINT,
    n_inactivo BIGINT, n_desactivado BIGINT"""


class DueNotices(StreamJob):
    """Maintain the due notices for the roster rows processed so far.

    The state holds each account's first row by ``src_pos``. If an earlier row arrives late, the
    account is reclassified, which can add, update or retract its notice.
    """

    name = "due_notices"

    def __init__(
        self,
        managers: DataFrame,
        ledger: DataFrame,
        policy: Policy,
        state_dir: str | None = None,
    ) -> None:
        super().__init__(managers.sparkSession, state_dir)
        self.folder = f"{self.folder}/{policy.run_date}"
        self._managers = deduplicate_managers(managers)
        self._ledger = ledger
        self._policy = policy
        key_columns = ["id_usuario"]
        self._accounts = KeyedTable(
            self.spark, f"{self.folder}/accounts", _ACCOUNTS_SCHEMA, key_columns
        )
        self._notices = KeyedTable(
            self.spark, f"{self.folder}/notices", _NOTICES_SCHEMA, key_columns
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        row = struct("src_pos", "correo", "ultimo_login", "id_jefatura")
        first_rows_df = stream_df.groupBy("id_usuario").agg(
            min_by(row, "src_pos").alias("row")
        )
        return first_rows_df.select("id_usuario", "row.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = classify_rows(self._accounts.upsert(batch_df), self._policy)
        is_due = is_idle(self._policy) & (col("notice_route") == DUE)
        notice = struct(
            "src_pos",
            "id_usuario",
            col("correo").alias("recipient"),
            "dias_inactivo",
            "estado",
            "nombre_jefatura",
        )
        routed_df = route_notices(
            attach_manager(changed_df, self._managers), self._ledger
        )
        self._notices.upsert(
            routed_df.select("id_usuario", when(is_due, notice).alias("notice"))
        )

    def result(self) -> DataFrame:
        return self._notices.read().filter(isnotnull("notice")).select("notice.*")


class WorkbookInbox(StreamJob):
    """Ingest each workbook exactly once: valid ones into ``rosters``, invalid into ``quarantine``.

    For a file source, set ``inbox`` to the input directory so that empty files are also detected.
    """

    name = "workbook_inbox"

    def __init__(
        self,
        spark: SparkSession,
        policy: Policy,
        state_dir: str | None = None,
        inbox: str | None = None,
    ) -> None:
        super().__init__(spark, state_dir)
        self._policy, self._inbox = policy, inbox
        self.rosters = StoredTable(spark, f"{self.folder}/rosters")
        self.quarantine = StoredTable(spark, f"{self.folder}/quarantine")
        self._counts = StoredTable(spark, f"{self.folder}/counts", _FILE_COUNTS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        workbooks = Workbooks(batch_df)
        batch_label = f"batch-{batch_id}"
        self.rosters.append_once(workbooks.rows(), batch_label)
        self.quarantine.append_once(workbooks.refused(), batch_label)
        self._counts.append_once(self._count_accounts(workbooks), batch_label)
        workbooks.release()
        if self._inbox:
            self._refuse_empty_files()
        for table in (self.rosters, self.quarantine, self._counts):
            table.merge_appends()

    def result(self) -> DataFrame:
        return self._counts.read()

    def _refuse_empty_files(self) -> None:
        """Quarantine empty files and record them in the counts table.

        Each append skips files already in its table, so retrying after a failure between the two
        writes creates no duplicates.
        """
        empty_files_df = read_empty_workbooks(self.spark, self._inbox)
        new_files_df = materialize(
            empty_files_df.join(self.quarantine.read(), "file_path", "left_anti")
        )
        if not new_files_df.isEmpty():
            workbooks = Workbooks(new_files_df)
            counts_df = self._count_accounts(workbooks)
            self._counts.append(
                counts_df.join(self._counts.read(), "file_path", "left_anti")
            )
            self.quarantine.append(workbooks.refused())
            workbooks.release()

    def _count_accounts(self, workbooks: Workbooks) -> DataFrame:
        is_user = col("kind") == USER
        first_row = min_by(struct("correo", "ultimo_login"), "row_no")
        accounts_df = (
            workbooks.rows()
            .filter(is_user)
            .groupBy("file_path", "id_usuario")
            .agg(first_row.alias("first"), count("*").alias("n_rows"))
            .select("file_path", "n_rows", "first.*")
        )
        status_counts = [
            count_if(col("estado") == s).alias(count_column_name(s)) for s in STATUSES
        ]
        counts_df = (
            classify_rows(accounts_df, self._policy)
            .groupBy("file_path")
            .agg(F.sum("n_rows").alias("n_rows"), *status_counts)
        )
        is_valid = col("verdict") == OK
        count_columns = [
            when(is_valid, zeroifnull(name)).alias(name)
            for name in counts_df.columns[1:]
        ]
        files_df = (
            workbooks.verdicts().filter(is_user).join(counts_df, "file_path", "left")
        )
        return files_df.select("file_path", "site", "verdict", *count_columns)


def stream_roster_notices(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the due notices from roster rows, which may arrive out of order."""
    tables = Tables(spark, data_dir)
    job = DueNotices(tables.managers(), tables.ledger(USER), policy, state_dir)
    return job.catch_up(read_feed(tables, "users_raw"))


def stream_workbook_inbox(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Ingest workbooks as they arrive and count each user workbook's accounts by status."""
    tables = Tables(spark, data_dir)
    inbox = None if has_workbook_table(tables) else data_dir
    return WorkbookInbox(spark, policy, state_dir, inbox).catch_up(
        read_workbook_feed(tables)
    )
