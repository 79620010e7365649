"""Determine which notices and digests to send.

A *route* is ``due`` if the message should be sent, and otherwise gives the reason it should not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, isnull, lit, when

from idlewatch.functions.text import has_text
from idlewatch.operators.accounts import attach_manager
from idlewatch.operators.joins import lookup_join
from idlewatch.policy import MANAGER, USER

DUE = "due"
UNROUTABLE = "unroutable"
SKIPPED = "skipped"
HELD = "held"


def route_notices(
    accounts: DataFrame, ledgers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``notice_route`` to cleaned accounts.

    ``ledgers`` has ``kind`` and ``correo`` columns, and its addresses are compared exactly as
    stored. If it has an ``awaited`` column, true marks an address whose previous message has no
    delivery result yet; such an address is held rather than skipped.
    """
    return _assign_route(
        accounts, "correo", "notice_route", ledgers.filter(col("kind") == USER), by
    )


def route_digests(
    managers: DataFrame, ledgers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``digest_route`` to cleaned managers. See ``route_notices`` for ``ledgers``."""
    ledger = ledgers.filter(col("kind") == MANAGER)
    return _assign_route(managers, "correo_jefatura", "digest_route", ledger, by)


def route_messages(
    messages: DataFrame, ledgers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``route`` to messages of both kinds. See ``route_notices`` for ``ledgers``."""
    return _assign_route(messages, "recipient", "route", ledgers, [*by, "kind"])


def route_candidates(
    candidates: DataFrame,
    managers: DataFrame,
    ledgers: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each candidate to its manager and add ``notice_route`` and ``digest_route``.

    ``digest_route`` is null where the manager is missing or unknown. With both routes on the
    account, teams whose digest is not due can be filtered out before aggregation.
    """
    with_managers = attach_manager(candidates, route_digests(managers, ledgers, by), by)
    return route_notices(with_managers, ledgers, by)


def filter_unnotified(
    df: DataFrame, ledger: DataFrame, address_col: str = "correo"
) -> DataFrame:
    """Return the rows whose address is not in ``ledger``. Nulls on either side never match."""
    notified = ledger.select(col("correo").alias(address_col)).distinct()
    return lookup_join(df, notified, [address_col], "left_anti")


def _assign_route(
    df: DataFrame,
    address_col: str,
    route_col: str,
    ledger: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    is_pending = col("awaited") if "awaited" in ledger.columns else lit(False)
    ledger_status = ledger.groupBy(*by, col("correo").alias(address_col)).agg(
        bool_and(is_pending).alias("_only_awaited")
    )
    route = (
        when(~has_text(address_col), UNROUTABLE)
        .when(isnull("_only_awaited"), DUE)
        .when(col("_only_awaited"), HELD)
        .otherwise(SKIPPED)
    )
    return (
        lookup_join(df, ledger_status, [*by, address_col])
        .withColumn(route_col, route)
        .drop("_only_awaited")
    )
