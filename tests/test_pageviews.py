import os
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tallyworks.pageviews import domains, dumps, queries, rankings
from tallyworks.pageviews.duckdb_sql import ENTRIES
from tallyworks.sources.files import listing_settings
from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.arrivals import read_line_stream
from tests.support import (
    SimulatedCrash,
    Inbox,
    assert_rows_equal,
    to_multiset,
    crashing_stream_options,
    fast_stream_options,
)

HOURS = [datetime(2024, 5, 6, hour) for hour in range(2)]
PARTITION_DIRS = [f"dump_hour=2024-05-06 0{hour}%3A00%3A00" for hour in range(2)]


def make_lines_df(spark, *lines):
    return create_dataframe(spark, zip(lines), "line string")


def test_malformed_dump_lines_load_with_nulls(spark, at):
    expected = {
        "aa Main_Page 3 0": ("aa", "Main_Page", 3, 0),
        "de.m\tA\u00a0B%20  2.5 \t+07 extra tokens": ("de.m", "A\u00a0B%20", 3, 7),
        " en Shifted 1 9": ("", "en", None, 1),
        "en Big 3000000001 3000000001": ("en", "Big", None, 3000000001),
        "en ": ("en", "", None, None),
        "": ("", None, None, None),
    }
    Inbox(at("dumps")).add_lines(list(expected), PARTITION_DIRS[1])
    loaded_df = dumps.load_dumps(dumps.read_dumps(spark, at("dumps")), at("typed"))
    assert_rows_equal(loaded_df, [(HOURS[1], *entry) for entry in expected.values()])


def test_top_entries_keep_duplicates_and_sort_nulls_last(spark):
    lines = [
        "en B 9 1",
        "en B 9 1",
        "en B 9",
        "en A:x 9 5",
        "en C ? 0",
        "en",
        "en.m D 99 0",
        "EN E 99 0",
    ]
    entries_df = dumps.parse_domain_entries(make_lines_df(spark, *lines), "en")
    expected = [("A:x", 9, 5), ("B", 9, 1), ("B", 9, 1), ("B", 9, None), ("C", None, 0)]
    assert_rows_equal(
        rankings.get_top_entries(entries_df),
        [(n, "en", *row) for n, row in enumerate(expected, 1)],
    )
    articles_df = rankings.get_top_entries(rankings.articles(entries_df))
    assert_rows_equal(
        articles_df, [(n, "en", *row) for n, row in enumerate(expected[1:], 1)]
    )


def test_only_desktop_and_mobile_sites_are_compared(spark):
    lines = [
        "en A",
        "en.m A",
        "en a",
        "en.m B 1",
        "en.b C",
        "en.m.m D",
        ".m E",
        "de.m F",
        "fr ",
        " it G",
    ]
    assert_rows_equal(
        domains.compute_mobile_overlap(dumps.entries(make_lines_df(spark, *lines))),
        [("en", 1, 1, 1), ("de", 0, 0, 1)],
    )


def test_hourly_ranking_handles_late_data_negative_counts_and_crash_recovery(spark, at):
    inbox = Inbox(at("dumps"))
    ranking = rankings.HourlyRanking(spark, at("ranking"), k=2)
    inbox.add_lines(
        ["en A 9 0", "en B 8 0", "en C 7 0", "en D 1 0", "en X:y 99 0", "de Z 99 0"],
        PARTITION_DIRS[0],
    )
    inbox.add_lines(["en E 1 0", "en E 1 0", "en F ? 0"], PARTITION_DIRS[1])
    inbox.add_lines(["en A -5 0"], PARTITION_DIRS[0])
    inbox.add_lines(["en D 7 0"], PARTITION_DIRS[0])
    lines_df = read_line_stream(spark, inbox.path, 1, [dumps.DUMP_HOUR_FIELD])

    with pytest.raises(SimulatedCrash):
        ranking.follow(
            lines_df, crashing_stream_options(at("checkpoint"), after=2)
        ).drain()
    assert_rows_equal(
        ranking.read(),
        [(HOURS[0], 1, "B", 8), (HOURS[0], 2, "C", 7), (HOURS[1], 1, "E", 2)],
    )
    ranking.follow(lines_df, fast_stream_options(at("checkpoint"))).drain()
    assert_rows_equal(
        ranking.read(),
        [(HOURS[0], 1, "B", 8), (HOURS[0], 2, "D", 8), (HOURS[1], 1, "E", 2)],
    )


def test_jobs_can_start_before_first_dump_arrives(spark, at):
    inbox = Inbox(at("dumps"))
    ranking = rankings.HourlyRanking(spark, at("ranking"))
    assert dumps.read_dumps(spark, inbox.path).isEmpty()
    stream = ranking.follow(
        read_line_stream(spark, inbox.path, 1, [dumps.DUMP_HOUR_FIELD]),
        fast_stream_options(at("checkpoint")),
    )
    Inbox(at("upload")).add_lines(["en A 9 0"])
    os.rename(at("upload"), os.path.join(inbox.path, PARTITION_DIRS[0]))
    stream.drain()
    assert_rows_equal(ranking.read(), [(HOURS[0], 1, "A", 9)])


def test_stream_does_not_launch_one_task_per_dump_file(spark, at):
    inbox = Inbox(at("dumps"))
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    for _ in range(num_files):
        inbox.add_lines(["en A 1 0"], PARTITION_DIRS[0])
    ranking = rankings.HourlyRanking(spark, at("ranking"))
    stream = ranking.follow(
        read_line_stream(spark, inbox.path, num_files, [dumps.DUMP_HOUR_FIELD]),
        fast_stream_options(at("checkpoint")),
    )
    stream.drain()
    assert_rows_equal(ranking.read(), [(HOURS[0], 1, "A", num_files)])

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(stream.query.runId))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < num_files
    assert all(spark.conf.get(key, None) is None for key in listing_settings(spark))


def test_sorted_export_contains_all_entries_in_order(spark, data_dir, duck):
    rows = sorted(queries.sorted_export(spark, data_dir).collect())
    expected = duck.sql(
        f"SELECT * EXCLUDE (dump_hour) FROM ({ENTRIES}) WHERE domain LIKE 'en%' ORDER BY view_count NULLS FIRST"
    ).fetchall()
    assert [(row.place, row.view_count) for row in rows] == [
        (n, row[2]) for n, row in enumerate(expected, 1)
    ]
    assert_rows_equal([row[1:] for row in rows], expected)


def test_preview_prints_and_returns_five_matching_entries(
    spark, data_dir, duck, capsys
):
    rows = queries.popular_preview(spark, data_dir).collect()
    matching_sql = f"SELECT * EXCLUDE (dump_hour) FROM ({ENTRIES}) WHERE domain = 'en' AND view_count > 500"
    assert len(rows) == 5 and to_multiset(rows) <= to_multiset(
        duck.sql(matching_sql).fetchall()
    )
    stdout = capsys.readouterr().out
    assert all(row.page_name in stdout for row in rows)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    valid_by_domain_sql = f"FROM ({ENTRIES}) WHERE domain <> '' AND view_count IS NOT NULL GROUP BY domain"
    counts = dict(
        duck.sql(
            f"SELECT domain, list(view_count ORDER BY view_count) {valid_by_domain_sql}"
        ).fetchall()
    )
    rows = queries.view_quantiles(spark, data_dir).collect()
    assert {row.domain: row.n for row in rows} == {
        domain: len(values) for domain, values in counts.items()
    }
    for row in rows:
        for name, quantile in domains.QUANTILES.items():
            lower_rank = bisect_left(counts[row.domain], row[name])
            upper_rank = bisect_right(counts[row.domain], row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * row.n + 1
                and upper_rank >= (quantile - 0.002) * row.n - 1
            )
