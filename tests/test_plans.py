"""Regression tests for query plan structure and the storage location of intermediate results."""

import re
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit

from tallyworks.activity import logins
from tallyworks.activity import queries as activity
from tallyworks.ledger import queries as ledger
from tallyworks.meetups import queries as meetups
from tallyworks.music.catalogue import cheapest_items
from tallyworks.operators.records import filter_records
from tallyworks.pageviews import dumps
from tallyworks.pageviews import queries as pageviews
from tallyworks.people import queries as people
from tallyworks.people.register import oldest
from tallyworks.plans.explain import get_physical_operators, get_plan_text
from tallyworks.plans.lineage import materialize, materialized, create_scratch_folder
from tallyworks.session import session_settings
from tallyworks.sources.folder import Folder
from tallyworks.texts import queries as texts
from tallyworks.votes import queries as votes


@pytest.fixture
def entries(spark, data_dir):
    return dumps.entries(pageviews.LINES.read(spark, data_dir))


def test_column_filter_is_pushed_below_sort(entries):
    is_english = col("domain").startswith("en")
    operators = get_physical_operators(entries.orderBy("view_count").filter(is_english))
    assert operators == get_physical_operators(
        entries.filter(is_english).orderBy("view_count")
    )
    assert operators.index("Filter") < operators.index("Sort")


def test_python_predicate_is_not_pushed_below_sort(entries):
    operators = get_physical_operators(
        filter_records(
            entries.orderBy("view_count"), lambda entry: entry["domain"] == "en"
        )
    )
    assert operators.index("Sort") < operators.index("MapInArrow")


@pytest.mark.parametrize(
    "report, pushed",
    [
        (ledger.group_ranges, "EqualTo(nom_grpo,loader_v1)"),
        (pageviews.top_articles, "StringStartsWith(line,en)"),
        (meetups.watchlist_reach, "In(meetup, [m1,m2,m3,m4,m5])"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, report, pushed):
    assert pushed in "".join(
        re.findall(r"PushedFilters: .*", get_plan_text(report(spark, data_dir)))
    )


@pytest.mark.parametrize(
    "report", [votes.partition_health, ledger.consumer_lag, ledger.backlog_batches]
)
def test_offset_reports_prune_message_body_column(spark, data_dir, report):
    assert "msg_value" not in get_plan_text(report(spark, data_dir))


@pytest.mark.parametrize(
    "report", [people.in_age_range, activity.overview, activity.commit_rows]
)
def test_json_is_scanned_once_and_parsed_once_on_fast_path(spark, data_dir, report):
    df = report(spark, data_dir)
    assert get_physical_operators(df).count("Scan") == 1
    assert (
        len(
            re.findall(
                r"(?<!THEN )from_json\(StructField\((?!_misfit)", get_plan_text(df)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "extremes", [cheapest_items, lambda df: oldest(df, "F")], ids=["cheapest", "oldest"]
)
def test_min_and_max_ties_are_found_in_single_pass(spark, extremes):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    name = col("id").cast("string")
    bucket = floor(col("id") / 300)
    item_columns = {
        "category": lit("Pop"),
        "title": name,
        "artist": name,
        "price": bucket,
    }
    df = spark.range(900, numPartitions=7).mapInArrow(count_rows, "id long")
    result_df = extremes(
        df.withColumns(
            {**item_columns, "gender": lit("F"), "name": name, "age": bucket}
        )
    )
    assert (len(result_df.collect()), rows_processed.value) == (300, 900)


def test_top_logins_query_does_not_parse_payloads(spark, tmp_path):
    (tmp_path / "events.json").write_text(
        '{"actor": {"login": "ann"}, "payload": {"size": 1}}'
    )
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert "StructField(payload" not in get_plan_text(
            logins.get_archive_top_logins(spark, str(tmp_path))
        )
    assert spark.table(logins.EVENTS_VIEW).select("payload.size").first()[0] == 1


def test_top_k_avoids_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_operators(
        pageviews.top_articles(spark, data_dir)
    )
    assert "Exchange" not in get_physical_operators(
        pageviews.top_articles(spark, data_dir)
    )
    assert (
        get_physical_operators(pageviews.top_pages_per_domain(spark, data_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_message_validation_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    operators = get_physical_operators(votes.message_validation(spark, data_dir))
    assert operators.count("Exchange") == 1 and "BroadcastHashJoin" in operators
    assert not [
        operator
        for operator in operators
        if "Python" in operator or "Arrow" in operator
    ]


@pytest.mark.parametrize(
    "report", [texts.concatenated, pageviews.sorted_export, texts.without_first_lines]
)
def test_ordered_reports_avoid_single_partition_shuffle(spark, data_dir, report):
    assert not re.search(
        "SinglePartition|Window", get_plan_text(report(spark, data_dir))
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = Folder(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    assert all(
        checkpoint_dir.uri.removeprefix("file:") in uri
        for uri in materialized_df.inputFiles()
    )


def test_materialized_cleans_up_data_and_shuffle_files_on_exit(spark):
    local_dir = Path(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()[0]
    )
    initial_shuffle_files = set(local_dir.rglob("shuffle_*"))
    with materialized(spark.range(100).repartition(3)) as materialized_df:
        files = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert len(materialized_df.collect()) == 100 and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    deadline = time.monotonic() + 10
    while not set(local_dir.rglob("shuffle_*")) <= initial_shuffle_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "step")
