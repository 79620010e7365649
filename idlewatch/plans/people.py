"""Entity resolution for accounts that share a mailbox or belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    regexp_count,
    struct,
    when,
)

from idlewatch.functions.names import names_match, whole_name
from idlewatch.functions.status import is_idle
from idlewatch.functions.text import has_text
from idlewatch.operators.accounts import classify_accounts, normalize_addresses
from idlewatch.operators.graphs import connected_components, link_by_key
from idlewatch.operators.joins import flag_members, lookup_join
from idlewatch.operators.people import (
    find_identities,
    link_by_full_name,
    link_identities,
)
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables


def linked_accounts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group accounts linked by shared addresses, and flag groups that have an active account."""
    users = Tables(spark, data_dir).users().filter(isnotnull("id_usuario"))
    addresses = normalize_addresses(users).filter(has_text("correo"))
    node_keys = addresses.select(
        col("id_usuario").alias("node"), col("correo").alias("key")
    )
    accounts = classify_accounts(users, policy).select(
        "id_usuario", "dias_inactivo", "estado"
    )
    grouped_accounts = _with_group_id(accounts, link_by_key(node_keys))
    group_stats = grouped_accounts.groupBy("group_id").agg(
        count("*").alias("group_size"), bool_or(~is_idle(policy)).alias("group_active")
    )
    return lookup_join(grouped_accounts, group_stats, ["group_id"]).select(
        "id_usuario", "group_id", "group_size", "estado", "group_active"
    )


def match_duplicate_people(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find people with duplicate accounts, and identify which to keep and which can be closed.

    Matching uses every name and address an account has had in any export, ignoring case, accents,
    word order and trailing notes. Two accounts match if either the full name or a personal address
    is equal and the other field differs by at most one typo. A surname may be missing, but must
    not conflict. Team mailboxes and colleagues' addresses are not used as evidence.

    Returns one row per current account of each person who has more than one. ``person_id`` is
    their lowest id and ``keep_id`` their most recently used account. ``closable`` flags their other
    accounts if these are idle and ``evidence`` is "name_and_address". The other evidence values
    need manual review: "name" means an account with no personal address shares three or more name
    tokens with exactly one other account, and "conflicting_names" means transitive matches link
    names that do not match each other.
    """
    tables = Tables(spark, data_dir)
    users = tables.users().filter(isnotnull("id_usuario"))
    all_records = users.unionByName(tables.history(), allowMissingColumns=True)
    identities = materialize(find_identities(all_records))

    output_columns = ["id_usuario", "nombre", "correo", "dias_inactivo", "estado"]
    full_name = whole_name("nombre").alias("name")
    current_accounts = classify_accounts(users, policy).select(
        *output_columns, "ultimo_login", full_name
    )
    accounts = materialize(
        flag_members(current_accounts, identities, ["id_usuario"], "has_identity")
    )
    edges = link_identities(identities).union(link_by_full_name(accounts))
    grouped_accounts = _with_group_id(accounts, connected_components(edges))
    name_completeness = struct(
        regexp_count("name", lit(" ")), bitwise_not("id_usuario")
    )
    people = (
        grouped_accounts.groupBy("group_id")
        .agg(
            F.min("id_usuario").alias("person_id"),
            count("*").alias("n_accounts"),
            F.max(struct("ultimo_login", "id_usuario"))["id_usuario"].alias("keep_id"),
            bool_and("has_identity").alias("has_addresses"),
            max_by("name", name_completeness).alias("fullest_name"),
        )
        .filter(col("n_accounts") > 1)
    )
    matched_accounts = materialize(
        lookup_join(grouped_accounts, people, ["group_id"], "inner")
    )
    name_conflicts = matched_accounts.filter(~names_match("name", "fullest_name"))
    evidence = (
        when(col("has_conflict"), "conflicting_names")
        .when(col("has_addresses"), "name_and_address")
        .otherwise("name")
    )
    is_idle_duplicate = is_idle(policy) & (col("id_usuario") != col("keep_id"))
    closable = (is_idle_duplicate & (evidence == "name_and_address")).alias("closable")
    return flag_members(
        matched_accounts, name_conflicts, ["group_id"], "has_conflict"
    ).select(
        "person_id",
        *output_columns,
        "n_accounts",
        "keep_id",
        evidence.alias("evidence"),
        closable
    )


def _with_group_id(accounts: DataFrame, components: DataFrame) -> DataFrame:
    group_ids = components.withColumnsRenamed(
        {"node": "id_usuario", "group": "group_id"}
    )
    joined = accounts.join(group_ids, "id_usuario", "left")
    return materialize(
        joined.withColumn("group_id", coalesce("group_id", "id_usuario"))
    )
