"""Transformations on the skewed login log, where one service account may have a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lead

from idlewatch.functions.dates import period_number, add_days
from idlewatch.operators.joins import lookup_join


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Return the logins with a non-null account id and timestamp."""
    return logins.filter(isnotnull("id_usuario") & isnotnull("login_at"))


def last_logins(logins: DataFrame) -> DataFrame:
    """Return one row per account with its ``last_login_at``."""
    return (
        filter_valid_logins(logins)
        .groupBy("id_usuario")
        .agg(F.max("login_at").alias("last_login_at"))
    )


def compute_activity_spans(logins: DataFrame, days: int) -> DataFrame:
    """Compute each account's ``first_at`` and ``last_at`` per calendar ``period`` of ``days`` days.

    An inactivity gap of that length cannot fit inside a period, so the spans are enough to find all
    such gaps. They reduce even the most active account to a few rows per year before the shuffle.
    """
    return (
        filter_valid_logins(logins)
        .groupBy("id_usuario", period_number(col("login_at"), days).alias("period"))
        .agg(F.min("login_at").alias("first_at"), F.max("login_at").alias("last_at"))
    )


def with_next_login(spans: DataFrame) -> DataFrame:
    """Add ``next_at``, the account's first login after the span, or null for its last span."""
    account_window = Window.partitionBy("id_usuario").orderBy("period")
    return spans.withColumn("next_at", lead("first_at").over(account_window))


def join_logins_after_notices(
    logins: DataFrame, notices: DataFrame, days: int
) -> DataFrame:
    """Join each notice to its account's logins within ``days`` days after ``sent_at``.

    Those logins fall in the notice's calendar period or the next. Adding the period to the join key
    spreads a hot account across tasks, and compares each login only with notices close in time.
    """
    login_at = col("login_at")
    sent_at = col("sent_at")
    period_days = max(days, 1)
    sent_period = period_number(sent_at, period_days)
    # These bounds are pushed down to the scan, which skips data outside the notices' time range.
    lower_bound = notices.agg(F.min(sent_at)).scalar()
    upper_bound = notices.agg(F.max(add_days(sent_at, days))).scalar()
    logins_in_range = filter_valid_logins(logins).filter(
        login_at.between(lower_bound, upper_bound)
    )
    joined = lookup_join(
        logins_in_range.withColumn("_period", period_number(login_at, period_days)),
        notices.withColumn("_period", explode(array(sent_period, sent_period + 1))),
        ["id_usuario", "_period"],
        "inner",
    )
    is_in_window = (login_at > sent_at) & (login_at <= add_days(sent_at, days))
    return joined.filter(is_in_window).drop("_period")


def with_first_return(
    notices: DataFrame, logins: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Add ``returned_at`` to notices: the first login within ``days`` days of sending, or null."""
    first_logins = (
        join_logins_after_notices(logins, notices.select(*keys, "sent_at"), days)
        .groupBy(*keys)
        .agg(F.min("login_at").alias("returned_at"))
    )
    return notices.join(first_logins, list(keys), "left")
