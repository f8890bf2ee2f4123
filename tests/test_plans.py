"""Physical-plan checks: pruning and push-down reach the scans, code tables
are broadcast, per-key caps are partitioned windows, and no job plans a
cartesian product."""

from __future__ import annotations

import re

import pytest

from quadro.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.derive_cnpj(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") == 3 for s in schemas)


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(jobs.active_companies(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "EqualTo(matriz_filial,1)" in pushed and "EqualTo(situacao_cadastral,02)" in pushed


def test_code_tables_are_broadcast(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.label_codes(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") >= 3


def test_network_adjacency_is_capped_per_node(spark, sf001):
    from quadro.operators import network, ownership
    from quadro.sources.tables import Registry
    plan = plan_of(network.capped_adjacency(ownership.ownership_edges(Registry(spark, sf001))))
    assert plan.count("WindowGroupLimit") >= 2


def test_contact_keys_are_listed_by_compiled_code(spark, sf001):
    from quadro.operators import contacts
    from quadro.sources.tables import Registry
    listed = re.findall(r"Generate [^\n]*", plan_of(contacts.contact_keys(Registry(spark, sf001))))
    assert listed and not any("lambda" in step for step in listed)


@pytest.mark.parametrize("name", ["contact_peers", "held_companies", "paginate_listing",
                                  "direct_links", "search_entities_trigram"])
def test_caps_are_partitioned_windows(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for window in re.findall(r"Window \[[^\n]*", plan):
        assert "partitionBy" in window or "specifiedwindowframe" in window.lower()
    assert "Window" in plan or "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["by_state", "by_municipality", "by_municipality_secondary", "by_state_primary",
                                  "economic_group", "company_profile", "search_entities_substring",
                                  "registry_stats", "sharing_phone"])
@pytest.mark.parametrize("auto_broadcast", ["10485760", "-1"], ids=["small", "no-auto-broadcast"])
def test_no_cartesian_products(spark, sf001, name, auto_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto_broadcast)
    try:
        plan = plan_of(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan


def test_like_matches_broadcast_the_bounded_side(spark, sf001):
    plan = plan_of(jobs.by_municipality_secondary(spark, sf001))
    for join in re.findall(r"BroadcastNestedLoopJoin[^\n]*", plan):
        assert "BuildRight" in join or "BuildLeft" in join


def test_spread_only_touches_scans_with_few_splits(spark):
    from quadro.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(100).repartition(cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many) is many


ADDRESS_RULE = "translate("


@pytest.mark.parametrize("name", ["sharing_address", "sharing_email", "sharing_phone", "direct_links",
                                  "economic_group", "network_nodes", "search_entities_trigram"])
def test_questions_read_stored_tables(spark, sf001, name):
    """No site is normalised again, and the stored table streams past the few
    values asked for: it isn't shuffled."""
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    plan = plan_of(df)
    assert ADDRESS_RULE not in plan and "estabelecimentos.parquet" not in plan
    assert "SortMergeJoin" not in plan.split("== Initial Plan ==")[0]


def test_street_texts_are_spaced_once(spark, sf001):
    """Each step of the address rule reads the spaced text as a column."""
    plan = jobs.normalize_addresses(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("([0-9]+)[.]([0-9]+)") == 1


def test_activity_lists_are_labelled_without_a_shuffle(spark, sf001):
    plan = plan_of(jobs.label_code_list(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan
    assert "from_json" not in plan and "JsonToStructs" not in plan   # the code table is a constant


def test_hub_contacts_are_split(spark):
    """A key with most holders is joined by several tasks."""
    from quadro.operators import contacts
    keys = spark.range(40_000).selectExpr(
        "concat('site', id) AS cnpj", "'02' AS situacao_cadastral", "'email' AS kind",
        "if(id % 10 < 9, 'hub@x', concat(id div 30, '@x')) AS key")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = contacts.links_from_keys(keys.repartition(16))
        assert df.count() == 36_000 + 3_999   # the last value has one holder
        df.collect()
        assert "skew=true" in plan_of(df)
    finally:
        for k in settings:
            spark.conf.unset(k)
