import random
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from tallyworks.ledger import batches, lag, offsets
from tallyworks.ledger.offsets import LEDGER_SCHEMA
from tallyworks.ledger.reset import reset_to_time
from tallyworks.ledger.store import Ledger
from tallyworks.plans.explain import get_physical_operators
from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.message_log import MESSAGE_SCHEMA
from tests.support import NOON, assert_rows_equal, message

ENTRIES = [
    (10, 90, 95),
    (0, 512, 520),
    (0, 216, 300),
    (0, 216, 301),
    (0, 216, 300),
    (3, None, 7),
    None,
]
SAVED_LEDGER_ROWS = [
    ("g", "t", ENTRIES),
    ("g", "u", [(None, 1, 2)]),
    ("G", "t", []),
    ("it's", "t", [(1, 4, None)]),
]
SAVED_LEDGER_ROWS.append(("h", "t", None))


@pytest.fixture(scope="module")
def ledger(spark):
    return create_dataframe(spark, SAVED_LEDGER_ROWS, LEDGER_SCHEMA)


def make_message_log_df(spark, offsets_by_part):
    rows = [
        message(offset, None, part=part)
        for part, part_offsets in offsets_by_part.items()
        for offset in part_offsets
    ]
    return create_dataframe(spark, rows + rows[::2], MESSAGE_SCHEMA)


def test_group_resumes_at_minimum_from_offset(ledger):
    assert_rows_equal(
        offsets.get_resume_offsets(ledger),
        [("g", "t", 0, 216), ("g", "t", 10, 90), ("it's", "t", 1, 4)],
    )


def test_group_name_is_safe_from_sql_injection(ledger):
    assert_rows_equal(offsets.group_ranges(ledger, "it's"), [("t", 1, 4, None)])
    assert offsets.group_ranges(ledger, "g").count() == 6
    assert offsets.group_ranges(ledger, "g' OR '1' = '1").isEmpty()


def test_format_offsets_sorts_numerically_and_never_returns_null(ledger):
    formatted_df = ledger.select(offsets.format_offsets(col("tpic_offs")))
    assert_rows_equal(formatted_df, zip(["0:216,0:216,0:512,10:90", "", "", "1:4", ""]))


def test_save_replaces_group_topic_offsets_and_is_idempotent(spark, ledger, at):
    store = Ledger(spark, at("ledger"))
    store.import_rows(ledger)
    log_df = make_message_log_df(
        spark, {0: [100, 900], 3: [1, 2], 4: [2**33, 2**33 + 9]}
    )
    ranges_df = batches.plan_next_ranges(log_df, store.next_offsets("g"))
    ranges_df = create_dataframe(spark, ranges_df.collect(), ranges_df.schema)
    for _ in range(2):
        store.save("g", ranges_df)
        assert_rows_equal(
            store.read(),
            [
                ("g", "t", [(0, 520, 570), (3, 7, 7), (4, 2**33, 2**33 + 10)]),
                *SAVED_LEDGER_ROWS[1:],
            ],
        )


def test_groups_can_save_to_same_ledger_concurrently(spark, at):
    groups = ["g", "G", "../it's", ""]

    def save_three_batches(group):
        for offset in range(3):
            Ledger(spark, at("ledger")).save(
                group,
                batches.aggregate_offset_ranges(
                    make_message_log_df(spark, {0: [offset]})
                ),
            )

    with ThreadPoolExecutor(len(groups)) as pool:
        list(pool.map(save_three_batches, groups))
    assert_rows_equal(
        Ledger(spark, at("ledger")).read(),
        [(group, "t", [(0, 2, 3)]) for group in groups],
    )


def test_ledger_with_many_groups_is_read_in_one_scan(spark, tmp_path):
    store = Ledger(spark, str(tmp_path))
    store.save(
        "g", batches.aggregate_offset_ranges(make_message_log_df(spark, {0: [1]}))
    )
    (group_dir,) = tmp_path.glob("group-*")
    for index in range(1000):
        shutil.copytree(group_dir, tmp_path / f"group-{index}")
    assert (
        get_physical_operators(store.read()).count("Scan") == 1
        and len(store.read().inputFiles()) > 1000
    )


def test_reset_counts_replayed_and_skipped_messages_and_preserves_other_rows(
    spark, ledger, at
):
    store = Ledger(spark, at("ledger"))
    store.import_rows(ledger)
    seconds = {
        0: {100: -1, 150: 0, 170: -9, 216: 5},
        1: {4: -2, 9: -1},
        10: {80: -1, 90: -1, 99: 3},
    }
    messages = [
        message(offset, None, second, part=part)
        for part in seconds
        for offset, second in seconds[part].items()
    ]
    offset_changes = reset_to_time(
        store, "g", create_dataframe(spark, messages * 2, MESSAGE_SCHEMA), NOON
    )
    assert_rows_equal(
        offset_changes,
        [("t", 0, 216, 150, 2, 0), ("t", 1, 4, 10, 0, 2), ("t", 10, 90, 99, 0, 1)],
    )
    assert_rows_equal(
        store.read(),
        [
            ("g", "t", [(0, 150, 150), (1, 10, 10), (10, 99, 99)]),
            *SAVED_LEDGER_ROWS[1:],
        ],
    )


def test_ledger_accepts_new_path_and_rejects_plain_parquet_table(spark, ledger, at):
    assert Ledger(spark, at("new")).read().isEmpty()
    ledger.write.parquet(at("plain"))
    with pytest.raises(ValueError, match="other than a ledger"):
        Ledger(spark, at("plain"))


@pytest.mark.parametrize("width", [1, 50, 200])
def test_backlog_batches_count_distinct_messages(spark, width):
    log_offsets = sorted(random.Random(width).sample(range(-300, 600), 400)) + [2**40]
    expected = []
    for batch_index in sorted(
        {(offset - log_offsets[0]) // width for offset in log_offsets}
    ):
        start = log_offsets[0] + batch_index * width
        until = min(start + width, log_offsets[-1] + 1)
        expected.append(
            (
                "t",
                0,
                batch_index,
                start,
                until,
                sum(start <= offset < until for offset in log_offsets),
            )
        )
    assert_rows_equal(
        batches.plan_backlog_batches(
            make_message_log_df(spark, {0: log_offsets}), width
        ),
        expected,
    )


def test_consumer_lag_matches_brute_force_count(spark):
    rng = random.Random(5)
    offset_pool = [
        base + step for base in (-70, 2**22 - 70, 2**50) for step in range(140)
    ]
    offsets_by_part = {0: rng.sample(offset_pool, 250), 1: [5], 2: []}
    ledger_rows = [
        (
            f"g{n}",
            "t",
            [(n % 3, rng.choice(offset_pool), rng.choice([None, *offset_pool]))],
        )
        for n in range(150)
    ]
    ledger_rows.append(("open", "t", [(0, -(2**62), None)]))

    expected = []
    for group, topic, [(part, start, until)] in ledger_rows:
        pending = [offset for offset in offsets_by_part[part] if offset >= start]
        replay_count = sum(until is not None and offset < until for offset in pending)
        expected.append((group, topic, part, start, len(pending), replay_count))
    assert_rows_equal(
        lag.compute_consumer_lag(
            create_dataframe(spark, ledger_rows, LEDGER_SCHEMA),
            make_message_log_df(spark, offsets_by_part),
        ),
        expected,
    )


def test_audit_offsets_detects_each_mismatch_type(spark):
    ledger_rows = [("g", "t", [(0, 9, 12), (1, 22, 22), (2, 21, 21), (7, 0, 0)])]
    findings_df = lag.audit_offsets(
        create_dataframe(spark, ledger_rows, LEDGER_SCHEMA),
        make_message_log_df(spark, dict.fromkeys(range(4), [10, 20])),
    )
    expected = [
        (0, "before_start"),
        (1, "past_end"),
        (3, "no_offset"),
        (7, "unknown_partition"),
    ]
    assert_rows_equal(findings_df.select("tpic_part", "finding"), expected)
