"""Test query plans for scalability: skew handling, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    md5,
    spark_partition_id,
    substring,
    when,
)

from idlewatch.operators import similarity
from idlewatch.operators.digests import aggregate_team_pages
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first, number_rows
from idlewatch.operators.similarity import fuzzy_join
from idlewatch.plans import accounts, activity, ledgers, messages, reports
from tests.helpers import physical_plan, settings

N_ROWS = 120_000
# Lower Spark's size thresholds so it plans the test data as it would billions of rows.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Yield skewed accounts: a third share one manager and another third have a null manager."""
    row_id = col("id")
    manager_id = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    with settings(spark, LARGE_SCALE_CONF):
        df = spark.range(N_ROWS, numPartitions=16)
        yield df.select(row_id.alias("src_pos"), manager_id.alias("id_jefatura"))


def max_partition_share(df, weight=None) -> float:
    sizes_df = (
        df.checkpoint().groupBy(spark_partition_id()).agg(F.sum(weight or lit(1)))
    )
    return max(size for _, size in sizes_df.collect()) / N_ROWS


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_keys_unlike_plain_join(skewed, how):
    managers_df = skewed.groupBy("id_jefatura").count().filter("count > 0")
    assert max_partition_share(skewed.join(managers_df, "id_jefatura", "left")) > 0.33
    assert (
        max_partition_share(lookup_join(skewed, managers_df, ["id_jefatura"], how))
        < 0.1
    )


def test_row_numbering_spreads_skewed_group_across_partitions(skewed):
    assert max_partition_share(number_rows(skewed, ["src_pos"], ["id_jefatura"])) < 0.1


def test_pagination_spreads_skewed_team_across_partitions(skewed):
    digest_columns = dict.fromkeys(
        ["id_usuario", "nombre", "dias_inactivo", "estado"], col("src_pos")
    )
    assert (
        max_partition_share(
            aggregate_team_pages(skewed.withColumns(digest_columns), 50), "n_rows"
        )
        < 0.1
    )


def test_keep_first_partially_deduplicates_before_shuffle(skewed):
    before_shuffle = physical_plan(keep_first(skewed, ["id_jefatura"])).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_exploded_blocking_keys_are_never_broadcast(spark):
    texts_df = spark.range(10).select(col("id").cast("string"))
    assert "Broadcast" not in physical_plan(
        fuzzy_join(texts_df.toDF("a"), texts_df.toDF("b"))
    )


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def generate_addresses(spark, template: str):
    """Generate 20,000 addresses by filling ``template`` with eight pseudorandom characters."""
    token = substring(md5(col("id").cast("string")), 1, 8)
    return spark.range(20_000).select(
        "id", format_string(template, token).alias("_text")
    )


@pytest.mark.parametrize(
    ("form", "rows_per_text"),
    [
        pytest.param("%1$s.%1$s@example.com", 3, id="varied"),
        # Five spans, three of which need two partitions at this length.
        pytest.param("service.%1$s.%1$s@a.test", 9, id="same head"),
        pytest.param("service.%1$s@ab.example.com", 15, id="same outside one span"),
    ],
)
def test_fuzzy_join_bounds_shuffle_volume_and_partition_size(
    spark, monkeypatch, form, rows_per_text
):
    monkeypatch.setattr(similarity, "_KEYS_PER_PARTITION", 20_000)
    texts_df = generate_addresses(spark, form)
    left_df, right_df = (
        texts_df.filter(predicate).drop("id")
        for predicate in ("id <= 10000", "id >= 10000")
    )
    matches_df = fuzzy_join(left_df.toDF("a"), right_df.toDF("b"))
    assert matches_df.collect()
    assert (
        count_shuffled_rows(matches_df._jdf.queryExecution().executedPlan())
        < 20_000 * rows_per_text
    )
    partitioned_df, _ = similarity._build_blocking_keys(texts_df)
    sizes_df = partitioned_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in sizes_df.collect()) <= 40_000


def test_near_misses_are_not_joined_back_to_the_ledger(spark, small_data):
    with settings(spark, LARGE_SCALE_CONF):
        plan = physical_plan(ledgers.ledger_near_misses(spark, small_data))
    joins = re.findall(r"Join \[.*", plan)
    assert joins and all("_key" in join for join in joins)


def test_unnotified_users_prunes_unused_columns(spark, small_data):
    plan = physical_plan(accounts.unnotified_users(spark, small_data))
    assert plan.count("FileScan") == 3
    assert not re.search("observaciones|area|cargo", plan)


def test_digest_to_manager_join_adds_no_extra_shuffle(spark, small_data):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            physical_plan(messages.manager_digests(spark, small_data)).count("Exchange")
            == 4
        )


def test_filters_do_not_duplicate_login_parsing(spark, small_data):
    baseline_count, filtered_count = (
        physical_plan(job(spark, small_data)).count("regexp_replace")
        for job in (accounts.parse_logins, reports.upcoming_status_changes)
    )
    assert filtered_count == baseline_count > 0


@pytest.mark.parametrize(
    "job", [activity.approx_active_accounts, activity.unlisted_sign_ins]
)
def test_time_filters_are_pushed_down_to_login_scan(spark, small_data, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(job(spark, small_data))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(login_at", plan)
