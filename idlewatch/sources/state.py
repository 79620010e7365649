"""The state folder: tables that runs persist for the mailer and for later runs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from idlewatch.operators.receipts import merge_answers, with_outcome
from idlewatch.policy import KINDS
from idlewatch.session import materialize, run_concurrently, store_with_metrics
from idlewatch.sources.stored import StoredTable, glob_paths

# The message id is null for entries that were imported, repaired or compacted.
LEDGER_SCHEMA = "correo STRING, message_id STRING"
DELIVERY_RESULT_SCHEMA = """message_id STRING, best_ok BOOLEAN,
    failure STRUCT<attempted_at TIMESTAMP_NTZ, receipt_id BIGINT, error_text STRING>"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunState:
    """The state tables under one folder, which is created on the first write::

    ledgers/<kind>/          addresses that have been notified
    runs/<date>/outbox/      messages to send; a kind is planned once it is in a write's label
    runs/<date>/withheld/    messages that were not queued, with the reason
    runs/<date>/banner/      the image that the messages reference
    runs/<date>/mails/       the messages as complete emails, if they were built
    runs/<date>/journal/     the write-ahead log of the last commit
    runs/<date>/outcomes/    delivery results appended by completed commits
    """

    spark: SparkSession
    folder: str
    # Reuse table instances, since each caches the schema of its last write.
    _tables: dict[str, StoredTable] = field(
        default_factory=dict, init=False, compare=False
    )

    def ledger(self, kind: str) -> StoredTable:
        """Return the ledger for one kind. It reads as empty until an entry is written."""
        return StoredTable(self.spark, f"{self.folder}/ledgers/{kind}", LEDGER_SCHEMA)

    def ledgers(self) -> DataFrame:
        """Return the current entries of both ledgers, with a ``kind`` column."""
        users, managers = (
            self.ledger(kind).read().withColumn("kind", lit(kind)) for kind in KINDS
        )
        return users.unionByName(managers)

    def import_ledger(
        self, kind: str, entries: DataFrame, label: str = "import"
    ) -> None:
        """Import external entries into a ledger, once per label."""
        self.ledger(kind).append_once(entries.select("correo"), label)

    def record(self, entries: DataFrame) -> DataFrame:
        """Append entries to the ledger for their ``kind`` and return the materialized entries."""
        count_exprs = [count_if(col("kind") == kind) for kind in KINDS]
        entries, n_entries = store_with_metrics(materialize, entries, *count_exprs)
        self.extend_ledgers(entries, dict(zip(KINDS, n_entries)))
        return entries

    def extend_ledgers(
        self, entries: DataFrame, counts: Mapping[str, int], label: str | None = None
    ) -> None:
        """Append entries to the ledger for their ``kind``. A label makes the append idempotent.

        Kinds with zero entries in ``counts`` are skipped. Columns outside the ledger schema are
        dropped.
        """
        columns = [name for name in ("correo", "message_id") if name in entries.columns]

        def append(kind: str) -> None:
            ledger = self.ledger(kind)
            df = entries.filter(col("kind") == kind).select(*columns)
            if label:
                ledger.append_once(df, label)
            else:
                ledger.append(df)
            ledger.merge_appends()

        run_concurrently(
            self.spark, [partial(append, kind) for kind, n in counts.items() if n]
        )
        _log.info("new ledger entries: %s", counts)

    def outbox(self, run_date: date) -> StoredTable:
        """Return a run's outbox: one row per email, so a paginated digest has several."""
        return self._run_table(run_date, "outbox")

    def planned_forms(self, run_date: date) -> dict[str, str]:
        """Map each kind that a run has planned to the form of its messages."""
        labels = (write.label for write in self.outbox(run_date).live_writes())
        return dict(entry.split("-") for label in labels for entry in label.split("_"))

    def store_plan(
        self,
        run_date: date,
        forms: Mapping[str, str],
        messages: DataFrame,
        withheld: DataFrame,
        banner: DataFrame | None,
    ) -> None:
        """Persist a run's plan for the given kinds.

        The outbox is written last, so an interrupted attempt is never committed. A run has one
        banner: the first supplied by a completed step.
        """
        label = "_".join(f"{kind}-{form}" for kind, form in forms.items())
        outbox = self.outbox(run_date)
        banner_table = self.banner(run_date)
        writes = [
            partial(self._run_table(run_date, f"withheld/{label}").replace, withheld)
        ]
        if banner is not None and not (outbox.exists() and banner_table.exists()):
            writes.append(partial(banner_table.replace, banner))
        run_concurrently(self.spark, writes)
        outbox.append(messages, label)

    def messages(self, run_date: date) -> DataFrame:
        """Return the id, key and recipient of each message in a run's outbox."""
        first_pages = self.outbox(run_date).read().filter(col("page_no") == 1)
        return first_pages.select("message_id", "kind", "entity_id", "recipient")

    def withheld(self, run_date: date) -> DataFrame:
        """Return the messages that a planned run skipped, held back or could not address."""
        writes = self.outbox(run_date).live_writes()
        tables = [
            self._run_table(run_date, f"withheld/{write.label}") for write in writes
        ]
        return reduce(DataFrame.unionByName, map(StoredTable.read, tables))

    def banner(self, run_date: date) -> StoredTable:
        """Return the banner snapshot taken when a run was planned."""
        return self._run_table(run_date, "banner")

    def mails(self, run_date: date) -> StoredTable:
        """Return the table of complete emails built from a run's outbox."""
        return self._run_table(run_date, "mails")

    def journal(self, run_date: date) -> StoredTable:
        """Return the write-ahead log of a run's last commit, stored before any other change."""
        return self._run_table(run_date, "journal")

    def answers(self, run_date: date) -> StoredTable:
        """Return the table of delivery results recorded by a run's completed commits."""
        return self._run_table(run_date, "outcomes", DELIVERY_RESULT_SCHEMA)

    def outcomes(self, run_date: date) -> DataFrame:
        """Return queued messages with ``outcome`` and ``error_text`` as of the last commit."""
        results = merge_answers(self.answers(run_date).read())
        return with_outcome(self.messages(run_date).join(results, "message_id", "left"))

    def planned_runs(self) -> list[date]:
        """Return the dates of the runs that have a committed outbox."""
        folders = glob_paths(self.spark, f"{self.folder}/runs/????-??-??")
        dates = [date.fromisoformat(folder.rpartition("/")[2]) for folder in folders]
        return [run_date for run_date in dates if self.outbox(run_date).exists()]

    def _run_table(
        self, run_date: date, name: str, schema: str | None = None
    ) -> StoredTable:
        path = f"{self.folder}/runs/{run_date.isoformat()}/{name}"
        return self._tables.setdefault(path, StoredTable(self.spark, path, schema))
