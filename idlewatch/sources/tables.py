"""Readers for the input tables of a data folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from idlewatch.policy import KINDS, MANAGER, USER
from idlewatch.sources.ledgers import scan_ledger
from idlewatch.sources.mail import select_banner, select_templates
from idlewatch.sources.optional import load_if_present
from idlewatch.sources.receipts import scan_receipts
from idlewatch.sources.rosters import scan_roster
from idlewatch.sources.site_files import read_ledger_folder, read_workbook_folder


@dataclass(frozen=True)
class Tables:
    """A folder that holds each table as ``<name>.parquet``, a single file or a folder of files.

    Only the tables that a job reads need to exist.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def users(self) -> DataFrame:
        """Read the raw user roster, without cleaning or deduplication."""
        return scan_roster(self.spark, self.path("users_raw"), USER)

    def managers(self) -> DataFrame:
        """Read the raw manager roster, without cleaning or deduplication."""
        return scan_roster(self.spark, self.path("managers_raw"), MANAGER)

    def history(self) -> DataFrame:
        """Read historical snapshots of the user roster, identified by ``export_date``."""
        return scan_roster(self.spark, self.path("roster_history"), USER)

    def ledger(self, kind: str) -> DataFrame:
        """Read the previously notified addresses of one kind; empty if the table is missing."""
        return scan_ledger(self.spark, self.path(f"{kind}_ledger"), kind)

    def ledgers(self) -> DataFrame:
        """Read the union of both ledgers, with columns ``kind`` and ``correo``."""
        return self.ledger(USER).unionByName(self.ledger(MANAGER))

    def receipts(self) -> DataFrame:
        """Read the mailer's delivery attempts for all runs."""
        return scan_receipts(self.spark, self.path("receipts"))

    def logins(self) -> DataFrame:
        """Read the login events."""
        return self.read("logins")

    def workbook_files(self) -> DataFrame:
        """Read one row per site xlsx roster from its table, falling back to the raw files."""
        table = self._read_if_present("workbook_files")
        return read_workbook_folder(self.spark, self.folder) if table is None else table

    def ledger_files(self) -> DataFrame:
        """Read one row per site CSV ledger from its table, falling back to the raw files."""
        table = self._read_if_present("ledger_files")
        return read_ledger_folder(self.spark, self.folder) if table is None else table

    def templates(self, kinds: Sequence[str] = KINDS) -> dict[str, str]:
        """Return the message templates by kind."""
        return select_templates(self.read("mail_templates"), kinds)

    def banner(self) -> DataFrame | None:
        """Return the banner row, if the asset table exists and contains one."""
        assets = self._read_if_present("mail_assets")
        return None if assets is None else select_banner(assets)

    def read(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.parquet(self.path(name))

    def _read_if_present(self, name: str) -> DataFrame | None:
        return load_if_present(self.spark.read.format("parquet"), self.path(name))
