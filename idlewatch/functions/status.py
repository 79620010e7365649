"""Derive days idle and account status from the last login."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from idlewatch.functions.dates import elapsed_days
from idlewatch.functions.text import has_text, strip
from idlewatch.policy import ACTIVE, DEACTIVATED, INACTIVE, Policy


def days_idle(
    login: Column, policy: Policy, as_of: Column | date | None = None
) -> Column:
    """Return days from a login to ``as_of`` (default: run date), or ``no_login_days`` if null."""
    elapsed = elapsed_days(login, policy.run_date if as_of is None else as_of)
    return coalesce(elapsed, lit(policy.no_login_days))


def classify_status(days: Column, policy: Policy) -> Column:
    """Classify an account by days idle. Both thresholds are inclusive."""
    return (
        when(days >= policy.deactivated_days, DEACTIVATED)
        .when(days >= policy.inactive_days, INACTIVE)
        .otherwise(ACTIVE)
    )


def is_idle(policy: Policy) -> Column:
    """Check whether a classified account is a notification candidate (inactive or deactivated)."""
    return col("dias_inactivo") >= policy.inactive_days


def login_state(raw_login: Column | str, parsed_login: Column | str) -> Column:
    """Classify a login value as ``ok``, ``unreadable`` (failed to parse) or ``missing``."""
    return (
        when(isnotnull(parsed_login), "ok")
        .when(has_text(strip(raw_login)), "unreadable")
        .otherwise("missing")
    )


def count_column_name(status: str) -> str:
    """Return the name of the account count column for a status, such as ``n_activo``."""
    return f"n_{status.lower()}"
