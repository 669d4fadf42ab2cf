"""Tests for the voter change history (SCD Type 2). All IDs, parties and votes are synthetic."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from tallyworks.operators import skew
from tallyworks.operators.numbering import numbered
from tallyworks.plans.explain import get_physical_operators, get_plan_text
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.message_log import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from tallyworks.votes import history
from tallyworks.votes.schema import VOTER_SCHEMA
from tests.support import NOON, assert_rows_equal

VOTE_EVENT_SCHEMA = StructType(
    [
        *VOTER_SCHEMA,
        *(MESSAGE_SCHEMA[name] for name in ("sent_at", *MESSAGE_ID_COLUMNS)),
    ]
)
LATER = NOON + timedelta(seconds=1)


def history_of(spark, voters, votes):
    return history.build_change_history(
        create_dataframe(spark, voters, VOTER_SCHEMA),
        create_dataframe(spark, votes, VOTE_EVENT_SCHEMA),
    )


def test_history_without_skew_uses_one_shuffle_and_no_joins(spark):
    history_df = history_of(
        spark, [("1", "F", 30, "Alfa")], [("1", "F", 30, "Beta", NOON, "t", 0, 1)]
    )
    assert get_physical_operators(history_df).count("Exchange") == 1
    assert not re.search("Join|Broadcast", get_plan_text(history_df))


@pytest.mark.parametrize(
    "flood", [1_000, 3, 0], ids=["no floods", "some floods", "all floods"]
)
def test_duplicates_nulls_and_ties_yield_same_history_at_any_skew_threshold(
    spark, monkeypatch, flood
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", flood)
    voters = [("1", "F", 30, "Alfa")] * 2 + [
        ("2", None, None, None),
        (None, "M", 40, "Beta"),
    ]
    votes = [
        ("1", "F", 30, "Alfa", NOON, "t", 0, 1),
        *[("1", "F", 30, "Beta", NOON, "t", 0, 2)] * 2,
        ("1", None, 30, "Beta", NOON, "t", 1, 0),
        ("1", None, 30, "Beta", NOON, "u", 0, 0),
        ("1", "F", 30, "Alfa", LATER, "t", 0, 0),
        ("2", None, 0, "Beta", NOON, "t", 0, 3),
        ("2", None, 0, "Alfa", None, None, None, None),
        ("", "f", 30, "Alfa", NOON, "t", 0, 4),
        (None, "F", 30, "Alfa", NOON, "t", 0, 5),
    ]
    expected = [
        ("1", 1, "F", 30, "Alfa", None, NOON),
        ("1", 2, "F", 30, "Beta", NOON, NOON),
        ("1", 3, None, 30, "Beta", NOON, LATER),
        ("1", 4, "F", 30, "Alfa", LATER, None),
        ("2", 1, None, None, None, None, None),
        ("2", 2, None, 0, "Alfa", None, NOON),
        ("2", 3, None, 0, "Beta", NOON, None),
        ("", 1, "f", 30, "Alfa", NOON, None),
    ]
    assert_rows_equal(history_of(spark, voters, votes), expected)


def test_empty_inputs_yield_empty_history(spark):
    history_df = history_of(spark, [], [])
    assert history_df.isEmpty() and dict(history_df.dtypes)["version"] == "bigint"


def test_only_hot_keys_are_range_sorted_across_multiple_tasks(spark, monkeypatch):
    numbered_dfs = []

    def spy_numbered(df, order_by):
        numbered_dfs.append(numbered(df, order_by))
        return numbered_dfs[-1]

    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(history, "numbered", spy_numbered)
    hot_key_votes = [("1", "F", n // 2, "Alfa", NOON, "t", 0, n) for n in range(600)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history_df = history_of(spark, [("2", "M", 40, "Beta")], hot_key_votes).select(
            "cpf", "version", "idade"
        )
    assert_rows_equal(
        history_df, [("2", 1, 40), *(("1", n + 1, n) for n in range(300))]
    )
    assert [df.count() for df in numbered_dfs] == [600, 300]
    assert all(len(df.inputFiles()) > 4 for df in numbered_dfs)
