"""Tests for the event archive jobs. The events and malformed lines defined here are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyworks.activity import events, logins, queries, repositories
from tallyworks.activity.duckdb_sql import EVENTS_CTE
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.arrivals import read_line_stream
from tallyworks.streaming.runner import StreamOptions
from tests.support import (
    SimulatedCrash,
    Inbox,
    assert_rows_equal,
    crashing_stream_options,
    fast_stream_options,
)


def make_event_json(
    id="1", login="ann", repo="r", type="PushEvent", at="2024-05-06T00:42:13Z", **fields
):
    base_fields = {
        "id": id,
        "type": type,
        "actor": {"login": login},
        "repo": {"name": repo},
        "created_at": at,
    }
    return json.dumps({**base_fields, **fields})


def archive(spark, *lines):
    return create_dataframe(spark, enumerate(lines, 1), "line_id long, line string")


def test_profile_archive_counts_null_as_distinct_value_and_skips_blank_lines(spark):
    lines_df = archive(
        spark,
        make_event_json(),
        make_event_json(login="Ann", type="CreateEvent"),
        "no json",
        " ",
        make_event_json(actor="text"),
    )
    assert_rows_equal(logins.profile_archive(lines_df), [(4, 3, 3, 1)])
    assert_rows_equal(logins.profile_archive(archive(spark, "")), [(0, 0, 0, 0)])


def test_top_logins_dataframe_and_sql_results_match(spark, at):
    lines = [
        make_event_json(login="b"),
        make_event_json(login="b"),
        make_event_json(login="c"),
        make_event_json(login="B"),
        make_event_json(actor="text"),
        "{",
    ]
    Inbox(at("archive")).add_lines([*lines, make_event_json(login="c", public=True)])
    events_df = logins.register_archive_view(spark, at("archive"))
    expected = [(1, "b", 2), (2, "c", 2), (3, None, 2)]
    assert "public" in events_df.columns
    assert_rows_equal(logins.top_logins(events_df, k=3), expected)
    assert_rows_equal(logins.get_top_logins_sql(spark, k=3), expected)


def test_distinct_actors_skips_non_objects_and_keeps_valid_fields(spark):
    actors = [
        {"id": 1, "login": ""},
        {"id": 1, "login": ""},
        {"id": "1", "login": 7},
        {},
        "text",
        None,
    ]
    actual = events.get_distinct_actors(
        archive(spark, *(make_event_json(actor=actor) for actor in actors))
    )
    assert_rows_equal(
        actual.select("actor_id", "login"), [(1, ""), (None, "7"), (None, None)]
    )


def test_explode_commits_requires_push_event_with_array_of_objects(spark):
    valid_commits = [
        {"sha": "a", "author": {"name": "N"}, "message": "two\nlines"},
        {"sha": 5, "author": "text"},
    ]
    payloads = [
        valid_commits,
        [],
        [valid_commits[0], None],
        [valid_commits[0], 3],
        valid_commits[0],
    ]
    lines = [make_event_json(payload={"commits": commits}) for commits in payloads]
    actual = events.explode_commits(
        archive(
            spark,
            *lines,
            make_event_json(type="ForkEvent", payload={"commits": valid_commits}),
        )
    )
    assert_rows_equal(
        actual, [(1, 1, "r", "a", "N", "two\nlines"), (1, 2, "r", "5", None, None)]
    )


def test_daily_load_is_idempotent_and_keeps_first_valid_line_per_id(spark, at):
    invalid_lines = [
        make_event_json(at="2024-02-30T00:00:00Z"),
        make_event_json(id=None),
        "{",
    ]
    lines_df = archive(
        spark,
        *invalid_lines,
        make_event_json(),
        make_event_json(login="later"),
        make_event_json(2, None, at="2024-05-07T23:59:59Z"),
    )
    expected = [
        (
            "1",
            date(2024, 5, 6),
            datetime(2024, 5, 6, 0, 42, 13),
            "PushEvent",
            "ann",
            "r",
        ),
        (
            "2",
            date(2024, 5, 7),
            datetime(2024, 5, 7, 23, 59, 59),
            "PushEvent",
            None,
            "r",
        ),
    ]
    for _ in range(2):
        assert_rows_equal(
            events.load_daily_table(lines_df, at("events"), at("invalid")), expected
        )
        assert_rows_equal(
            spark.read.parquet(at("invalid")), enumerate(invalid_lines, 1)
        )
    partitions = sorted(
        path.name for path in Path(at("events")).iterdir() if path.is_dir()
    )
    assert partitions == ["event_date=2024-05-06", "event_date=2024-05-07"]


def test_repo_top_login_ignores_nulls(spark):
    lines = [
        make_event_json(login=login)
        for login in (None, None, None, "b", "b", "a", "a", "c")
    ]
    actual = repositories.summarize_repos(
        archive(
            spark,
            *lines,
            make_event_json(login=None, repo="q", type="x"),
            make_event_json(repo=None),
        )
    )
    assert_rows_equal(actual, [("r", 8, 8, 3, "a"), ("q", 1, 0, 0, None)])


def test_login_and_repo_with_same_name_are_distinct_nodes(spark):
    lines_df = archive(
        spark,
        make_event_json(login="a b", repo="a b"),
        make_event_json(login="a b", repo="a b"),
        make_event_json(login=None),
    )
    assert_rows_equal(
        repositories.compute_contribution_rank(lines_df, 1, 0.5),
        [("login", "a b", 0.5), ("repo", "a b", 0.5)],
    )


def test_live_login_counts_are_exactly_once_across_restart(spark, at):
    inbox = Inbox(at("archive"))
    counts = logins.LiveLoginCounts(spark, at("counts"))
    inbox.add_lines(
        [
            make_event_json(1),
            make_event_json(1),
            make_event_json(1, "bob"),
            make_event_json(None),
            make_event_json(2, None),
            "{",
            "",
        ]
    )
    inbox.add_lines([make_event_json("1"), make_event_json(3)])
    lines_df = read_line_stream(spark, inbox.path, files_per_batch=1)
    with pytest.raises(SimulatedCrash):
        counts.follow(
            lines_df, crashing_stream_options(at("checkpoint"), after=0)
        ).drain()
    assert_rows_equal(counts.read(), [("ann", 1), ("bob", 1)])
    counts.follow(lines_df, fast_stream_options(at("checkpoint"))).drain()
    assert_rows_equal(counts.read(), [("ann", 2), ("bob", 1)])


def test_distinct_login_estimates_are_within_tolerance(spark, data_dir, duck):
    exact = duck.sql(
        f"""{EVENTS_CTE} SELECT event_type, count(*), count(DISTINCT login) FROM event
        WHERE event_type IS NOT NULL AND login IS NOT NULL GROUP BY ROLLUP (event_type)"""
    ).fetchall()
    actual = queries.approx_distinct_logins(spark, data_dir).collect()
    assert_rows_equal([row[:2] for row in actual], [row[:2] for row in exact])
    assert {r[0]: r[2] for r in actual} == pytest.approx(
        {r[0]: r[2] for r in exact}, rel=0.05, abs=2
    )


def test_frequent_logins_are_within_error_bounds(spark, data_dir, duck):
    count_sql = f"{EVENTS_CTE} SELECT login, count(*) FROM event WHERE login IS NOT NULL GROUP BY login"
    exact = dict(duck.sql(count_sql).fetchall())
    total = sum(exact.values())
    actual = dict(queries.heavy_logins(spark, data_dir).collect())
    assert {login for login, n in exact.items() if n >= 0.005 * total} <= actual.keys()
    assert all(exact[login] >= 0.004 * total for login in actual)
    assert actual == pytest.approx(
        {login: exact[login] for login in actual}, abs=0.001 * total
    )


def test_live_counts_cap_state_partitions_at_core_count(spark, at):
    inbox = Inbox(at("archive"))
    cores = spark.sparkContext.defaultParallelism
    inbox.add_lines(['{"id": "1", "actor": {"login": "a"}}'] * 2)
    counts = logins.LiveLoginCounts(spark, at("counts"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        stream = counts.follow(
            read_line_stream(spark, inbox.path),
            StreamOptions(at("checkpoint"), interval=0),
        )
        stream.drain()
    assert_rows_equal(counts.read(), [("a", 1)])
    assert [
        state.numShufflePartitions
        for state in stream.query.recentProgress[0].stateOperators
    ] == [cores, cores]


@pytest.mark.parametrize(
    ("limits", "tasks"),
    [
        ({"spark.dynamicAllocation.maxExecutors": "2", "spark.executor.cores": "2"}, 4),
        ({"spark.cores.max": "3"}, 3),
        ({"spark.executor.cores": "2"}, 6),
    ],
)
def test_live_counts_cap_state_partitions_at_dynamic_allocation_limit(
    spark, at, limits, tasks
):
    inbox = Inbox(at("archive"))
    counts = logins.LiveLoginCounts(spark, at("counts"))
    inbox.add_lines(
        [
            make_event_json(1),
            make_event_json(1),
            make_event_json(2),
            make_event_json(1, "bob"),
        ]
    )
    dynamic_allocation_conf = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.sql.shuffle.partitions": "6",
        **limits,
    }
    allow_overrides_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_overrides_conf), session_settings(
        spark, dynamic_allocation_conf
    ):
        stream = counts.follow(
            read_line_stream(spark, inbox.path),
            StreamOptions(at("checkpoint"), interval=0),
        )
        stream.drain()
    assert_rows_equal(counts.read(), [("ann", 2), ("bob", 1)])
    assert [
        state.numShufflePartitions
        for state in stream.query.recentProgress[0].stateOperators
    ] == [tasks, tasks]
