"""Contact recovery for idle accounts with missing or invalid contacts in the current roster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from idlewatch.functions.text import has_text, is_well_formed
from idlewatch.operators.accounts import find_candidates, normalize_addresses
from idlewatch.operators.joins import flag_members, lookup_join
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import stage
from idlewatch.sources.tables import Tables

_CONTACT_COLUMNS = ("src_pos", "id_usuario", "correo", "id_jefatura")


def recover_contacts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Suggest an address or a manager for idle accounts that lack a valid one.

    A suggestion is the account's latest valid value, taken from a duplicate row in the current
    roster or else from the latest export that has one. Runs ignore it until the roster is corrected.
    """
    tables = Tables(spark, data_dir)
    users = tables.users()
    managers = tables.managers()
    candidates = _flag_missing_contacts(
        find_candidates(users, policy).select(*_CONTACT_COLUMNS), managers
    )
    incomplete_accounts = stage(
        candidates.filter(col("needs_address") | col("needs_manager"))
    )

    history = tables.history().filter(col("export_date") < policy.run_date)
    exports = history.select(*_CONTACT_COLUMNS, "export_date").union(
        users.select(*_CONTACT_COLUMNS, lit(policy.run_date))
    )
    contact_history = lookup_join(
        exports, incomplete_accounts, ["id_usuario"], "left_semi"
    )
    suggestions = (
        _flag_missing_contacts(normalize_addresses(contact_history), managers)
        .groupBy("id_usuario")
        .agg(
            _latest_valid_value("correo", unless="needs_address").alias("address"),
            _latest_valid_value("id_jefatura", unless="needs_manager").alias("manager"),
        )
    )
    address = when(col("needs_address"), col("address"))
    manager = when(col("needs_manager"), col("manager"))
    return incomplete_accounts.join(suggestions, "id_usuario", "left").select(
        *incomplete_accounts.columns,
        address["correo"].alias("suggested_address"),
        address["export_date"].alias("address_seen_on"),
        manager["id_jefatura"].alias("suggested_manager"),
        manager["export_date"].alias("manager_seen_on"),
    )


def _flag_missing_contacts(accounts: DataFrame, managers: DataFrame) -> DataFrame:
    return flag_members(accounts, managers, ["id_jefatura"], "manager_known").select(
        *accounts.columns,
        (~(has_text("correo") & is_well_formed("correo"))).alias("needs_address"),
        (~col("manager_known")).alias("needs_manager"),
    )


def _latest_valid_value(column: str, unless: str) -> Column:
    """Aggregate to the latest valid value and its ``export_date``, using the first row on ties."""
    sortable_value = struct(
        "export_date", bitwise_not("src_pos").alias("earliest"), column
    )
    return F.max(when(~col(unless), sortable_value))
