"""Entity resolution: link a person's accounts with edges from a ``node`` to a lower ``group``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    regexp_replace,
    size,
    split,
    struct,
)

from idlewatch.functions.names import (
    normalize_text,
    is_personal_address,
    local_part,
    name_variants,
    whole_name,
)
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.operators.similarity import fuzzy_join
from idlewatch.session import materialize


def find_identities(roster_rows: DataFrame) -> DataFrame:
    """Extract each account's distinct pairs of full ``name`` and personal ``address``.

    A missing name is inferred from the account's most frequent address, provided another row has a
    variant of that name with the same address. Less frequent addresses may belong to a colleague.
    """
    counts = materialize(
        roster_rows.filter(isnotnull("id_usuario") & col("correo").contains("@"))
        .groupBy("id_usuario", "nombre", "correo")
        .count()
        .withColumns(
            {"name": whole_name("nombre"), "address": normalize_text("correo")}
        )
        .drop("nombre", "correo")
    )
    named = counts.filter(is_personal_address("address", "name")).drop("count")
    unnamed = (
        counts.filter(isnull("name"))
        .groupBy("id_usuario", "address")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent = keep_first(
        unnamed, ["id_usuario"], struct(-col("count"), "address")
    )
    inferred = most_frequent.select(
        "id_usuario", whole_name(local_part("address")).alias("name"), "address"
    )
    observed = named.select(
        explode(name_variants("name")).alias("name"), "address"
    ).distinct()
    return named.unionByName(
        lookup_join(inferred, observed, ["name", "address"], "left_semi")
    ).distinct()


def link_identities(identities: DataFrame) -> DataFrame:
    """Link identities that match exactly on name or address and are within one edit on the other.

    One name may omit trailing words of the other, but names that both have a surname and differ in
    it are not linked. Addresses with different digits never match, since digits distinguish people
    with the same name. Among accounts with an identical name and address, only the lowest id is
    used for fuzzy matching.
    """
    deduplicated = materialize(
        identities.groupBy("name", "address")
        .agg(F.min("id_usuario").alias("first_id"))
        .withColumn("number", regexp_replace("address", r"\D", ""))
    )
    variants = deduplicated.withColumn("form", explode(name_variants("name")))
    exact_pairs = lookup_join(identities, deduplicated, ["name", "address"]).select(
        "id_usuario", "first_id"
    )
    fuzzy_name_pairs = _fuzzy_match_pairs(variants, equal=["address"], near="form")
    fuzzy_address_pairs = _fuzzy_match_pairs(
        variants, equal=["form", "number"], near="address"
    )
    return _pairs_to_edges(
        exact_pairs.union(fuzzy_name_pairs).union(fuzzy_address_pairs)
    )


def link_by_full_name(accounts: DataFrame) -> DataFrame:
    """Link accounts when exactly two share a ``name`` of three or more words.

    Skip pairs where both have ``has_identity`` set, since their addresses suggest different people.
    """
    pairs = (
        accounts.filter(size(split("name", " ")) >= 3)
        .groupBy("name")
        .agg(
            F.min("id_usuario").alias("one"),
            F.max("id_usuario").alias("other"),
            ((count("*") == 2) & ~bool_and("has_identity")).alias("is_pair"),
        )
    )
    return _pairs_to_edges(pairs.filter("is_pair").select("one", "other"))


def _fuzzy_match_pairs(
    variants: DataFrame, equal: Sequence[str], near: str
) -> DataFrame:
    """Return id pairs where a full-name row and a variant row are within one edit on ``near``."""
    multi_id_keys = (
        variants.groupBy(*equal)
        .agg((F.min("first_id") != F.max("first_id")).alias("is_contested"))
        .filter("is_contested")
    )
    match_candidates = materialize(
        lookup_join(variants, multi_id_keys, equal, "left_semi")
    )
    full_names = match_candidates.filter(col("form") == col("name"))
    left = full_names.select(*equal, near, "first_id").toDF(*equal, "ours", "one")
    right = match_candidates.select(*equal, near, "first_id").toDF(
        *equal, "theirs", "other"
    )
    pairs = fuzzy_join(left.drop("one"), right.drop("other").distinct(), within=equal)
    pairs = lookup_join(pairs, left, [*equal, "ours"], "inner")
    return lookup_join(right, pairs, [*equal, "theirs"], "inner").select("one", "other")


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("group")
    )
    return edges.filter(col("node") != col("group"))
