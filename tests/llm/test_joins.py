"""Test semi and anti joins on ID lists below and above the broadcast limit."""

from unittest import mock

import pytest

from advertmill.llm import joins
from advertmill.llm.joins import with_ids, without_ids
from advertmill.operators import sizing
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_on_large_data")


@pytest.mark.parametrize("broadcast_limit", [2**20, 2**8])
def test_semi_and_anti_joins_are_complementary(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    rows = [(doc_id, "a", 1) for doc_id in [None, None, 3, 4, *range(-500, 500)]]
    selected_ids = range(-600, 600, 3)
    docs = create_df(spark, "doc_id int, listed_id string, _word long", rows)
    ids = create_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [None, 3, *selected_ids]]
    )
    assert_same_rows(
        with_ids(docs, ids), [row for row in rows if row[0] in selected_ids]
    )
    assert_same_rows(
        without_ids(docs, ids), [row for row in rows if row[0] not in selected_ids]
    )


@pytest.mark.parametrize("pick", [with_ids, without_ids])
def test_prefilters_most_unmatched_rows_before_shuffle(spark, monkeypatch, pick):
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", 2**13)
    docs = spark.range(100_000).toDF("doc_id")
    with mock.patch.object(joins, "_match_ids", side_effect=joins._match_ids) as spy:
        pick(docs, docs.where("doc_id < 1000"))
    assert 1_000 <= spy.call_args.args[0].count() < 10_000
