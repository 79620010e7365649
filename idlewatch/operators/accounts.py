"""Transform raw roster rows into classified accounts and their managers.

``by`` lists the columns that partition the input into independent rosters, such as a site or an
export date, so that any number of rosters can be processed in one query plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from idlewatch.functions.dates import parse_day_first
from idlewatch.functions.status import days_idle, is_idle, classify_status
from idlewatch.functions.text import normalize
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.policy import Policy

CANDIDATE_COLUMNS = (
    "src_pos",
    "id_usuario",
    "nombre",
    "correo",
    "ultimo_login",
    "id_jefatura",
    "dias_inactivo",
    "estado",
)


def normalize_addresses(df: DataFrame, column: str = "correo") -> DataFrame:
    """Trim and lowercase an email address column without validating its syntax."""
    return df.withColumn(column, normalize(col(column).cast("string")))


def parse_last_login(users: DataFrame, policy: Policy) -> DataFrame:
    """Parse ``ultimo_login`` as a local timestamp, keeping the raw value in ``login_text``."""
    login = col("ultimo_login")
    raw_text = login.cast("string")
    source_type = users.schema["ultimo_login"].dataType
    if isinstance(source_type, DateType | TimestampType | TimestampNTZType):
        parsed = login.cast("timestamp_ntz")
    else:
        parsed = parse_day_first(raw_text, policy.extra_login_formats)
    return users.withColumns({"ultimo_login": parsed, "login_text": raw_text})


def with_status(
    accounts: DataFrame, policy: Policy, as_of: Column | None = None
) -> DataFrame:
    """Add ``dias_inactivo`` and ``estado``, derived from ``ultimo_login``."""
    with_idle_days = accounts.withColumn(
        "dias_inactivo", days_idle(col("ultimo_login"), policy, as_of)
    )
    return with_idle_days.withColumn(
        "estado", classify_status(col("dias_inactivo"), policy)
    )


def classify_rows(
    users: DataFrame, policy: Policy, as_of: Column | None = None
) -> DataFrame:
    """Normalize the address, parse the last login and classify the status of every roster row."""
    return with_status(
        parse_last_login(normalize_addresses(users), policy), policy, as_of
    )


def classify_accounts(
    users: DataFrame,
    policy: Policy,
    by: Sequence[str] = (),
    as_of: Column | None = None,
) -> DataFrame:
    """Deduplicate and classify accounts, keeping the first row even if a later one is more recent.

    Logins are parsed before the shuffle. Timestamps are smaller than strings, and after the shuffle
    Spark would re-parse the string for each predicate that a caller applies to the result.
    """
    accounts = keep_first(parse_last_login(users, policy), ["id_usuario", *by])
    return with_status(normalize_addresses(accounts), policy, as_of)


def find_candidates(
    users: DataFrame,
    policy: Policy,
    by: Sequence[str] = (),
    as_of: Column | None = None,
) -> DataFrame:
    """Return the idle accounts in a raw user roster, dropping any extra source columns.

    Active rows cannot be filtered out before deduplication, since they may take precedence over an
    idle row of the same account. That needs only their id and position, so their detail columns
    are nulled to reduce shuffle size.
    """
    detail_columns = ("nombre", "correo", "ultimo_login", "id_jefatura", "estado")
    classified = with_status(parse_last_login(users, policy), policy, as_of).select(
        *by, *CANDIDATE_COLUMNS
    )
    masked = classified.withColumns(
        {name: when(is_idle(policy), col(name)) for name in detail_columns}
    )
    return normalize_addresses(
        keep_first(masked, ["id_usuario", *by]).filter(is_idle(policy))
    )


def deduplicate_managers(managers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per manager id, so that a join to accounts cannot fan out."""
    deduplicated = keep_first(
        managers.filter(isnotnull("id_jefatura")), [*by, "id_jefatura"]
    )
    return normalize_addresses(deduplicated).select(
        *by,
        "id_jefatura",
        col("nombre").alias("nombre_jefatura"),
        col("correo").alias("correo_jefatura"),
    )


def attach_manager(
    accounts: DataFrame, managers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join accounts to deduplicated managers, keeping accounts without a match."""
    return lookup_join(accounts, managers, [*by, "id_jefatura"])
