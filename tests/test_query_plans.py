"""Test query plan properties that matter at scale but are not visible in the results."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest

from advertmill.operators import enrich, sizing
from advertmill.plans.landing import archive_responses
from advertmill.queries.registry import named_queries
from advertmill.scratch import (
    checkpoint_to_parquet,
    get_checkpoint_dir,
    transient_tables,
)
from advertmill.sources.files import input_path, read_input
from advertmill.sources.folders import HadoopPath
from tests.support import assert_same_rows, make_response, create_responses_df

QUERIES = named_queries()

pytestmark = pytest.mark.usefixtures("as_on_large_data")


@pytest.fixture
def explain(spark, odd_folder, capsys):
    def get_formatted_plan(query) -> str:
        df = QUERIES[query](spark, odd_folder) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_enrichment_has_no_shuffle_or_python_udf(
    spark, odd_folder, dictionaries, explain
):
    raw_adverts = read_input(spark, odd_folder, "raw_adverts")
    plan = explain(enrich.prepare_page_adverts(raw_adverts, dictionaries))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "json_parses", "python_steps"),
    [
        ("flatten_search_results", 4, 0),
        ("extract_embedded_state", 1, 0),
        ("extract_search_ids", 5, 0),
        ("extract_job_cards", 0, 1),
        ("extract_raw_descriptions", 0, 1),
        ("extract_job_records", 2, 1),
    ],
)
def test_filters_do_not_reparse_response_bodies(
    explain, name, json_parses, python_steps
):
    """JSON is parsed once for validation and once per extracted array, item or value.

    An array of items adds a second parse, which runs only if one of its strings may look like
    an object.
    """
    plan = explain(name)
    assert plan.count("from_json(") == json_parses
    assert plan.count(") ArrowEvalPython") == python_steps
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(kind", plan)
    assert get_shuffled_columns(plan) and "body" not in get_shuffled_columns(plan)


def test_kind_filter_prunes_partitions(spark, odd_folder, tmp_path, explain):
    responses_df = read_input(spark, odd_folder, "responses")
    responses_df.write.partitionBy("kind").parquet(input_path(tmp_path, "responses"))
    cards_df = QUERIES["extract_job_cards"](spark, str(tmp_path))
    assert re.search(r"PartitionFilters: .*kind#\d+ = search_page", explain(cards_df))
    assert_same_rows(cards_df, QUERIES["extract_job_cards"](spark, odd_folder))


def test_tags_are_shuffled_instead_of_descriptions(explain):
    shuffled_columns = get_shuffled_columns(explain("skill_demand"))
    assert "skill" in shuffled_columns and not shuffled_columns & {
        "job_description",
        "programming",
    }


def test_salary_filter_does_not_duplicate_salary_parsing(explain):
    plan = explain("filter_adverts")
    assert plan.count("perfortnight") == 1
    assert "EqualTo(job_classification" in plan
    assert "job_description#" not in plan


def test_large_table_is_prefiltered_before_shuffle(
    spark, odd_folder, explain, monkeypatch
):
    descriptions = read_input(spark, odd_folder, "jobs_descriptions")
    batch_df = spark.range(10, 12).toDF("job_id")
    assert sizing.prefilter_if_large(descriptions, batch_df, ["job_id"]) is descriptions

    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    filtered_df = sizing.prefilter_if_large(descriptions, batch_df, ["job_id"])
    assert filtered_df.count() == 2 and not get_shuffled_columns(explain(filtered_df))

    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", 10)
    plan = explain(sizing.prefilter_if_large(descriptions, batch_df, ["job_id"]))
    assert "Broadcast" not in plan and "GreaterThanOrEqual(job_id,10)" in plan


def test_table_is_prefiltered_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", 8_000)
    table_df = spark.range(100_000)
    batch_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    filtered_df = sizing.prefilter_if_large(table_df, batch_df, ["id"])
    assert not sizing.can_broadcast(batch_df) and filtered_df.count() < 10_000
    assert filtered_df.join(batch_df, "id").count() == 1_000


def test_descriptions_are_filtered_by_role_before_tokenizing(explain):
    plan_nodes = explain("top_tags").split("\n\n")
    semi_join_index = next(
        i for i, node in enumerate(plan_nodes) if "Join type: LeftSemi" in node
    )
    assert semi_join_index < next(
        i for i, node in enumerate(plan_nodes) if "split(" in node
    )
    assert "job_description" not in get_shuffled_columns("\n\n".join(plan_nodes))


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffled"), [(2**20, {3}), (0, {2, 3, 4})]
)
def test_only_duplicate_response_bodies_are_shuffled(
    spark, store, monkeypatch, broadcast_limit, shuffled
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    responses_df = create_responses_df(
        spark, *(make_response(seq, "other", f"body {seq}") for seq in (1, 2, 3, 3, 4))
    )
    archive_responses(responses_df.where("seq = 1"), store.archive)
    spy_kwargs = {"autospec": True, "side_effect": type(responses_df).dropDuplicates}
    with mock.patch.object(type(responses_df), "dropDuplicates", **spy_kwargs) as spy:
        added_df = archive_responses(responses_df, store.archive)
    assert {row.seq for row in spy.call_args.args[0].collect()} - {1} == shuffled
    assert_same_rows(
        added_df.select("seq", "body"), [(seq, f"body {seq}") for seq in (2, 3, 4)]
    )


def test_repartition_if_small_does_not_execute_upstream_stages(spark):
    failing_df = (
        spark.range(2**22)
        .selectExpr("if(id >= 0, raise_error('ran'), id) AS id")
        .distinct()
    )
    sizing.repartition_if_small(failing_df)


@pytest.mark.parametrize(
    ("size", "partitions", "spread"),
    [
        (100, 1, False),
        (2**17, 1, True),
        (2**24, 1, True),
        (2**24, 512, False),
        (2**40, 1, False),
    ],
)
def test_only_inputs_that_leave_cores_idle_are_repartitioned(
    spark, size, partitions, spread
):
    df = spark.range(size, numPartitions=partitions)
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (sizing.repartition_if_small(df) is not df) == (
        spread and has_multiple_cores
    )


def test_transient_tables_removes_only_its_own_temporary_checkpoints(spark):
    existing_df = checkpoint_to_parquet(spark.range(3))
    checkpoint_dir = HadoopPath(spark, get_checkpoint_dir(spark))
    checkpoints_before = set(checkpoint_dir.names("work-*"))
    with transient_tables(spark):
        result_df = checkpoint_to_parquet(
            checkpoint_to_parquet(existing_df), lasting=True
        )
    assert len(set(checkpoint_dir.names("work-*")) ^ checkpoints_before) == 1
    assert_same_rows(result_df, existing_df)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
