"""Stop, failure and recovery tests for the streaming vote jobs. All IDs and malformed messages are synthetic."""

import math
import threading
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyworks.ledger.offsets import LEDGER_SCHEMA
from tallyworks.ledger.reader import GroupReader, RangeLog
from tallyworks.ledger.store import Ledger
from tallyworks.plans.explain import get_plan_text
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.backlog import Backlog
from tallyworks.streaming.message_log import MESSAGE_SCHEMA
from tallyworks.streaming.pacing import Backpressure
from tallyworks.streaming.runner import STREAM_SETTINGS, Batch
from tallyworks.votes import queries
from tallyworks.votes.audits import build_pending_parties
from tallyworks.votes.live_tally import LiveTally
from tallyworks.votes.loader import VoteLoader
from tallyworks.votes.parties import build_party_lookup
from tallyworks.votes.schema import VOTER_SCHEMA, RejectedInput, Verdict
from tallyworks.votes.traffic import TrafficCounts
from tallyworks.votes.voters import VoterTable, get_rejects_table
from tests.support import (
    NOON,
    PARTIES,
    SimulatedCrash,
    Inbox,
    assert_rows_equal,
    crashing_stream_options,
    message,
    fast_stream_options,
    vote,
    write_parties,
)


@pytest.fixture
def inbox(at):
    return Inbox(at("log"))


@pytest.fixture
def parties(spark, at):
    return build_party_lookup(spark.read.parquet(write_parties(at("parties"))))


@pytest.fixture
def new_loader(spark, at):
    write_parties(at("parties"))
    return lambda **kwargs: VoteLoader(
        spark, at("parties"), at("votes"), at("rejects"), **kwargs
    )


def make_vote_messages(*offsets, **message_kwargs):
    return [message(offset, vote(str(offset)), **message_kwargs) for offset in offsets]


def get_loaded_offsets(loader):
    return sorted(row.msg_offset for row in loader.votes.read().collect())


def test_each_message_is_loaded_or_rejected_exactly_once(spark, inbox, new_loader, at):
    first_batch = [
        message(1, vote()),
        message(2, vote()),
        message(3, "{"),
        message(7, '{"sigla": "BBB"}', part=1),
    ]
    log = inbox.add_messages(
        first_batch + first_batch[:1],
        [
            *first_batch,
            message(5, vote(sigla="?")),
            *make_vote_messages(1, topic="other"),
        ],
    )
    loader = new_loader(ledger=at("ledger"), group="g")
    loader.start(
        replace(log, topics=["t"]), fast_stream_options(at("checkpoint"))
    ).drain()

    expected_votes = [
        ("1", "F", 30, "Alfa"),
        ("1", "F", 30, "Alfa"),
        (None, None, 0, "Beta Nova"),
    ]
    assert_rows_equal(loader.votes.read().select(*VOTER_SCHEMA.names), expected_votes)
    assert_rows_equal(
        loader.rejects.read().select("msg_offset", "verdict"),
        [(3, "malformed"), (5, "unknown_code")],
    )
    assert_rows_equal(loader.reader.ledger.read(), [("g", "t", [(0, 5, 6), (1, 8, 8)])])


def test_new_stream_resumes_from_ledger_offsets(spark, inbox, new_loader, at):
    ledger_rows = [
        ("g", "t", [(0, 512, 600), (0, 216, 300), (1, None, 9), (2, 40, 45)]),
        ("g", "u", [(0, 21, 22)]),
        ("G", "t", [(1, 99, 99)]),
    ]
    Ledger(spark, at("ledger")).import_rows(
        create_dataframe(spark, ledger_rows, LEDGER_SCHEMA)
    )
    log = inbox.add_messages(
        make_vote_messages(215, 216, 513)
        + make_vote_messages(3, part=1)
        + make_vote_messages(20, 21, topic="u")
    )
    loader = new_loader(ledger=at("ledger"), group="g")
    loader.start(log, fast_stream_options(at("checkpoint"))).drain()

    assert get_loaded_offsets(loader) == [3, 21, 216, 513]
    assert_rows_equal(
        loader.reader.ledger.read(),
        [("g", "t", [(0, 216, 514), (1, 3, 4), (2, 40, 40)]), *ledger_rows[1:]],
    )


def test_corrupt_ledger_raises_instead_of_reading_as_empty(
    spark, inbox, new_loader, at
):
    Ledger(spark, at("ledger")).import_rows(
        create_dataframe(spark, [("g", "t", [(0, 5, 6)])], LEDGER_SCHEMA)
    )
    for part_file in Path(at("ledger")).rglob("*.parquet"):
        part_file.write_bytes(b"deliberately corrupted for the test")
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        new_loader(ledger=at("ledger"), group="g").start(
            inbox.add_messages(make_vote_messages(1)), fast_stream_options(at("c"))
        )


@pytest.mark.parametrize("crash_after", [0, 1])
def test_replayed_batch_loads_votes_exactly_once(inbox, new_loader, at, crash_after):
    log = inbox.add_messages(
        make_vote_messages(2, 4),
        make_vote_messages(4, 5),
        make_vote_messages(1, 2, 5, 6),
    )
    loader = new_loader(ledger=at("ledger"))
    with pytest.raises(SimulatedCrash):
        loader.start(
            log, crashing_stream_options(at("checkpoint"), crash_after)
        ).drain()
    assert get_loaded_offsets(loader) == [2, 4, 5][: 2 + crash_after]

    batch_ids = []
    loader.start(
        log,
        fast_stream_options(
            at("checkpoint"), lambda batch: batch_ids.append(batch.number)
        ),
    ).drain()
    assert batch_ids == list(range(crash_after, 3))
    assert get_loaded_offsets(loader) == [1, 2, 4, 5, 6]

    paths_before = sorted(Path(at("votes")).rglob("*"))
    loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    assert sorted(Path(at("votes")).rglob("*")) == paths_before


def test_batch_recomputes_same_rows_after_cache_loss(
    spark, inbox, new_loader, at, monkeypatch
):
    loader = new_loader()
    original_append = loader.votes.append

    def unpersist_and_append(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        original_append(*args)

    monkeypatch.setattr(loader.votes, "append", unpersist_and_append)
    log = inbox.add_messages(
        make_vote_messages(1, 2, 2),
        make_vote_messages(2, 3),
        make_vote_messages(1, 3, 4),
    )
    loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    assert get_loaded_offsets(loader) == [1, 2, 3, 4]


def test_stored_offsets_are_not_broadcast_after_checkpoint_loss(
    inbox, new_loader, at, monkeypatch
):
    new_loader().start(
        inbox.add_messages(make_vote_messages(1, 200)), fast_stream_options(at("lost"))
    ).drain()
    loader, plans = new_loader(), []
    original_append = loader.votes.append

    def capture_plan_and_append(df, *args):
        plans.append(get_plan_text(df))
        original_append(df, *args)

    monkeypatch.setattr(loader.votes, "append", capture_plan_and_append)
    loader.start(
        inbox.add_messages(make_vote_messages(2, 200)),
        fast_stream_options(at("checkpoint")),
    ).drain()
    assert get_loaded_offsets(loader) == [1, 2, 200]
    assert plans and all(
        "SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans
    )


def test_stored_offsets_are_read_once_and_joined_only_to_overlapping_batches(
    spark, inbox, new_loader, at, monkeypatch
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    new_loader().start(
        inbox.add_messages(make_vote_messages(63)), fast_stream_options(at("lost"))
    ).drain()
    loader, plans = new_loader(), []
    original_append = loader.votes.append

    def capture_plan_and_append(df, *args):
        plans.append(get_plan_text(df))
        original_append(df, *args)

    monkeypatch.setattr(loader.votes, "append", capture_plan_and_append)
    log = inbox.add_messages(
        make_vote_messages(64) + make_vote_messages(3, part=1),
        make_vote_messages(2, 65),
    )
    loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    assert get_loaded_offsets(loader) == [2, 3, 63, 64, 65]
    assert ["SortMergeJoin" in plan for plan in plans] == [True, False, True]
    for plan in plans[::2]:
        # The batch and the stored offsets are both read from cache, and only the batch is shuffled.
        above_batch_scan, above_offsets_scan, _ = plan.split("InMemoryTableScan (")
        assert "Exchange" in above_batch_scan and "Exchange" not in above_offsets_scan
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_ledger_is_saved_without_rescanning_batch(inbox, new_loader, at, monkeypatch):
    loader = new_loader(ledger=at("ledger"))
    save_calls = []
    monkeypatch.setattr(
        loader.reader.ledger,
        "save",
        lambda _, df: save_calls.append((get_plan_text(df), df.collect())),
    )
    loader.start(
        inbox.add_messages(
            make_vote_messages(9, 4, 4, 6) + make_vote_messages(2, part=1)
        ),
        fast_stream_options(at("checkpoint")),
    ).drain()
    ((plan, offset_ranges),) = save_calls
    assert_rows_equal(offset_ranges, [("t", 0, 4, 10), ("t", 1, 2, 3)])
    assert "verdict" not in plan


def test_handles_edge_case_messages_and_empty_batches_after_checkpoint_loss(
    inbox, new_loader, at
):
    new_loader().start(
        inbox.add_messages([message(63, None)] * 2), fast_stream_options(at("lost"))
    ).drain()
    edge_cases = [
        *make_vote_messages(None, 70, 70, 2**63 - 1),
        *make_vote_messages(5, topic=None),
        message(71, "{", 9, key="k"),
    ]
    loader, batch_sizes = new_loader(), []
    loader.start(
        inbox.add_messages([], edge_cases),
        fast_stream_options(
            at("checkpoint"), lambda batch: batch_sizes.append(batch.size)
        ),
    ).drain()
    assert batch_sizes == [1, 0, 5] and get_loaded_offsets(loader) == [5, 70, 2**63 - 1]
    assert_rows_equal(
        loader.rejects.read(),
        [(*message(63, None), "empty"), (*edge_cases[-1], "malformed")],
    )


def test_state_store_has_far_fewer_entries_than_messages(spark, inbox, new_loader, at):
    offsets = [*range(-50, 30_000, 3), 2**40]
    loader = new_loader()
    loader.start(
        inbox.add_messages(
            make_vote_messages(*offsets), make_vote_messages(*offsets[::7], 2**40)
        ),
        fast_stream_options(at("c")),
    ).drain()
    assert get_loaded_offsets(loader) == offsets
    with session_settings(spark, STREAM_SETTINGS):
        assert spark.read.format("statestore").load(at("c")).count() == 4


@pytest.mark.parametrize(
    "batches",
    [[[1, 2], [3, 4], [5]], [[1], [3, 4], [2, 5]]],
    ids=["in order", "one late"],
)
def test_loads_votes_exactly_once_after_checkpoint_loss(inbox, new_loader, at, batches):
    log = inbox.add_messages(*(make_vote_messages(*offsets) for offsets in batches))
    loader = new_loader(ledger=at("ledger"))
    with pytest.raises(SimulatedCrash):
        loader.start(log, crashing_stream_options(at("lost"), after=1)).drain()
    loader.start(log, fast_stream_options(at("new"))).drain()
    assert get_loaded_offsets(loader) == [1, 2, 3, 4, 5]


def test_unknown_code_fails_stream_until_party_table_is_corrected(
    spark, inbox, new_loader, parties, at
):
    invalid_batch = [message(2, vote()), message(3, vote(sigla="NNN")), message(4, "{")]
    log = inbox.add_messages(
        make_vote_messages(1),
        invalid_batch,
        [message(5, vote(sigla="NEW")), message(6, "{}")],
    )
    loader = new_loader(ledger=at("ledger"), fail_on=[Verdict.UNKNOWN_CODE])
    with pytest.raises(RejectedInput, match="unknown_code 'NNN' in message t/0/3"):
        loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    assert get_loaded_offsets(loader) == [1] and loader.rejects.read().isEmpty()
    assert_rows_equal(
        loader.reader.ledger.start_offsets(loader.reader.group), [("t", 0, 2)]
    )

    pending_parties = build_pending_parties(
        spark.read.parquet(log.path), parties
    ).collect()
    write_parties(at("parties"), PARTIES + pending_parties)
    loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    expected = [(1, "Alfa"), (2, "Alfa"), (3, "PENDENTE"), (5, "PENDENTE")]
    assert_rows_equal(loader.votes.read().select("msg_offset", "partido"), expected)


def test_successful_strict_load_runs_same_number_of_jobs_as_lenient_load(
    spark, inbox, at
):
    log = inbox.add_messages(
        [*make_vote_messages(1, 1), message(2, None), message(3, vote(sigla=None))], []
    )
    tracker = spark.sparkContext.statusTracker()
    job_counts = []
    for mode, fail_on in (("lenient", []), ("strict", [Verdict.UNKNOWN_CODE])):
        loader = VoteLoader(
            spark,
            write_parties(at("parties")),
            at(mode),
            at(f"{mode}-rejects"),
            fail_on=fail_on,
        )
        stream = loader.start(log, fast_stream_options(at(f"{mode}-checkpoint")))
        stream.drain()
        assert get_loaded_offsets(loader) == [1] and loader.rejects.read().count() == 2
        job_counts.append(len(tracker.getJobIdsForGroup(str(stream.query.runId))))
    assert job_counts[0] == job_counts[1] > 0


def test_strict_load_skips_messages_rejected_before_checkpoint_loss(
    inbox, new_loader, at
):
    new_loader().start(
        inbox.add_messages([message(1, vote(sigla="OLD"))]),
        fast_stream_options(at("lost")),
    ).drain()
    log = inbox.add_messages(
        make_vote_messages(2), [message(3, vote(sigla="NEW"), topic=None)] * 2
    )
    loader = new_loader(fail_on=[Verdict.UNKNOWN_CODE])
    with pytest.raises(RejectedInput, match="unknown_code 'NEW'"):
        loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    assert get_loaded_offsets(loader) == [2]


def test_rejects_are_reloaded_once_after_party_code_is_added(inbox, new_loader, at):
    unknown_code_messages = [
        message(2, vote(sigla="NEW")),
        message(3, vote(sigla="NEW", idade="x")),
        message(4, vote(sigla="?")),
    ]
    loader = new_loader()
    loader.start(
        inbox.add_messages(make_vote_messages(1) + unknown_code_messages),
        fast_stream_options(at("checkpoint")),
    ).drain()
    assert loader.reload_rejects().isEmpty()

    write_parties(at("parties"), [*PARTIES, ("NEW", "Nova")])
    assert_rows_equal(
        loader.reload_rejects().select("msg_offset", "partido"), [(2, "Nova")]
    )
    assert loader.reload_rejects().isEmpty() and get_loaded_offsets(loader) == [1, 2]


def test_running_stream_ignores_party_table_updates(inbox, new_loader, at):
    def overwrite_parties(batch):
        write_parties(at("parties"), [("AAA", "Renamed"), ("NEW", "Added")])

    log = inbox.add_messages(
        make_vote_messages(1), [message(2, vote()), message(3, vote(sigla="NEW"))]
    )
    loader = new_loader()
    loader.start(log, fast_stream_options(at("checkpoint"), overwrite_parties)).drain()
    assert_rows_equal(
        loader.votes.read().select("msg_offset", "partido"), [(1, "Alfa"), (2, "Alfa")]
    )


def test_graceful_stop_finishes_current_batch_without_starting_next(
    inbox, new_loader, at
):
    batch_running, batch_ids = threading.Event(), []

    def record_and_delay_batch(batch):
        batch_ids.append(batch.number)
        batch_running.set()
        time.sleep(0.5)

    log = inbox.add_messages(make_vote_messages(1), make_vote_messages(2))
    loader = new_loader()
    stream = loader.start(
        log, fast_stream_options(at("checkpoint"), record_and_delay_batch)
    )
    assert batch_running.wait(120)
    stream.stop()
    assert stream.wait(5) and get_loaded_offsets(loader) == [1]

    loader.start(
        log, fast_stream_options(at("checkpoint"), record_and_delay_batch)
    ).drain()
    assert batch_ids == [0, 1] and get_loaded_offsets(loader) == [1, 2]


def test_bounded_state_drops_duplicates_and_keeps_late_messages(inbox, new_loader, at):
    log = inbox.add_messages(
        make_vote_messages(1),
        make_vote_messages(1) + make_vote_messages(2, second=-(10**7)),
    )
    loader = new_loader()
    loader.start(
        log, replace(fast_stream_options(at("checkpoint")), remember="1 hour")
    ).drain()
    assert get_loaded_offsets(loader) == [1, 2]


@pytest.mark.parametrize(
    "interval, taken",
    [(1000.0, [(2, 2), (16, 4)]), (0.001, [(2, 2)] * 3)],
    ids=["fast", "slow"],
)
def test_catch_up_adapts_batch_size(spark, new_loader, at, interval, taken):
    backlog = Backlog(
        create_dataframe(spark, make_vote_messages(*range(6)), MESSAGE_SCHEMA),
        at("backlog"),
    )
    loader = new_loader()
    batch_stats_df = loader.catch_up(
        backlog,
        Backpressure(interval, min_rate=2 / interval),
        fast_stream_options(at("checkpoint")),
    )
    assert [(row.allowance, row.messages) for row in batch_stats_df.collect()] == taken
    assert get_loaded_offsets(loader) == list(range(6))


def test_slow_sink_throttles_to_min_rate_despite_large_backlog(
    spark, new_loader, at, monkeypatch
):
    monkeypatch.setattr(
        Batch, "seconds", lambda batch: [0.1, 0.1, 1000.0, 1000.0][batch.number]
    )
    backlog = Backlog(
        create_dataframe(spark, make_vote_messages(*range(20_000)), MESSAGE_SCHEMA),
        at("backlog"),
    )
    batch_stats_df = new_loader().catch_up(
        backlog,
        Backpressure(),
        replace(fast_stream_options(at("checkpoint")), max_batches=4),
    )
    assert [(row.allowance, row.messages) for row in batch_stats_df.collect()] == [
        (n, n) for n in (50, 400, 3200, 50)
    ]


def test_rate_limited_stream_delivers_all_messages_in_order_within_limit(
    spark, data_dir, duck
):
    rows = sorted(
        queries.capped_deliveries(spark, data_dir).collect(), key=lambda row: row[:3]
    )
    messages = duck.sql(
        "SELECT DISTINCT topic, part_no, msg_offset, msg_key FROM vote_messages"
    ).fetchall()
    assert_rows_equal([row[:4] for row in rows], messages)

    max_per_partition = max(
        50, math.ceil(max(Counter(row[:2] for row in messages).values()) / 8)
    )
    assert (
        max(Counter((*row[:2], row.batch_no) for row in rows).values())
        <= max_per_partition
    )
    assert all(
        a.batch_no <= b.batch_no for a, b in zip(rows, rows[1:]) if a[:2] == b[:2]
    )


def test_backpressure_ingests_all_messages_and_respects_min_rate(spark, data_dir, duck):
    batch_stats = queries.adaptive_intake(spark, data_dir).collect()
    message_count = len(
        duck.sql(
            "SELECT DISTINCT topic, part_no, msg_offset FROM vote_messages"
        ).fetchall()
    )
    assert sum(row.messages for row in batch_stats) == message_count
    assert batch_stats[0].allowance == 50 and all(
        max(row.messages, 50) <= row.allowance for row in batch_stats
    )


def test_late_and_replayed_messages_do_not_overwrite_newer_votes(
    spark, inbox, parties, at
):
    voters = VoterTable(spark, at("voters"))
    voters.add_earlier_poll(
        create_dataframe(
            spark, [("1", "M", 70, "Old"), ("9", "f", None, "Old")], VOTER_SCHEMA
        )
    )
    log = inbox.add_messages(
        [
            message(1, '{"cpf": "1", "sigla": "BBB"}', second=50),
            message(2, vote("2", "BBB")),
            message(3, ""),
        ],
        [
            message(4, vote("1"), second=10),
            message(5, vote("2")),
            message(6, vote(None)),
            message(3, ""),
        ],
        [message(2, vote("2", "BBB"))],
    )
    with pytest.raises(SimulatedCrash):
        voters.follow(
            log,
            parties,
            at("rejects"),
            crashing_stream_options(at("checkpoint"), after=1),
        ).drain()
    voters.follow(
        log, parties, at("rejects"), fast_stream_options(at("checkpoint"))
    ).drain()

    assert_rows_equal(
        voters.read(),
        [("1", None, 0, "Beta Nova"), ("2", "F", 30, "Alfa"), ("9", "f", None, "Old")],
    )
    rejects_df = get_rejects_table(spark, at("rejects")).read()
    assert_rows_equal(
        rejects_df.select("msg_offset", "verdict"), [(3, "empty"), (6, "no_cpf")]
    )


def test_strict_voter_stream_resumes_from_ledger_and_logs_each_batch(
    spark, inbox, parties, at, caplog
):
    voters = VoterTable(spark, at("voters"))
    reader = GroupReader(spark, at("ledger"), "g")
    reader.ledger.import_rows(
        create_dataframe(spark, [("g", "t", [(0, 2, 3)])], LEDGER_SCHEMA)
    )
    log = inbox.add_messages(
        make_vote_messages(1, 2), [*make_vote_messages(3), message(4, "{")]
    )
    with caplog.at_level("INFO", "tallyworks"), pytest.raises(
        RejectedInput, match="malformed in message t/0/4"
    ):
        voters.follow(
            log,
            parties,
            at("rejects"),
            fast_stream_options(at("checkpoint")),
            reader,
            Verdict.REJECTIONS,
        ).drain()
    assert_rows_equal(voters.read().select("cpf"), zip("2"))
    assert_rows_equal(reader.ledger.read(), [("g", "t", [(0, 3, 5)])])
    assert (
        "group g, batch 1, topic t: offsets 0:3 (partition 0 from 3 until 5)"
        in caplog.text
    )

    voters.follow(
        log, parties, at("rejects"), fast_stream_options(at("checkpoint")), reader
    ).drain()
    assert_rows_equal(voters.read().select("cpf"), zip("23"))


def test_range_log_discovers_new_partitions_and_counts_each_message_once(
    spark, inbox, at
):
    first_batch = (
        make_vote_messages(216, 216, 220)
        + make_vote_messages(90, part=10)
        + make_vote_messages(1, topic="other")
    )
    log = inbox.add_messages(
        first_batch,
        first_batch,
        first_batch
        + make_vote_messages(217)
        + make_vote_messages(7, part=2)
        + make_vote_messages(91, part=10),
    )
    range_log = RangeLog(spark, at("ranges"))
    with pytest.raises(SimulatedCrash):
        range_log.follow(
            replace(log, topics=["t"]),
            crashing_stream_options(at("checkpoint"), after=0),
        ).drain()
    range_log.follow(
        replace(log, topics=["t"]), fast_stream_options(at("checkpoint"))
    ).drain()
    expected = [
        (0, "t", *offset_range, "0:216,10:90")
        for offset_range in [(0, 216, 221, 2), (10, 90, 91, 1)]
    ]
    expected += [
        (1, "t", *offset_range, "0:217,2:7,10:91")
        for offset_range in [(0, 217, 218, 1), (2, 7, 8, 1), (10, 91, 92, 1)]
    ]
    assert_rows_equal(range_log.read(), expected)


@pytest.mark.parametrize("stop", ["after its write", "before its write"])
def test_live_tally_applies_vote_changes_exactly_once_after_crash(
    spark, inbox, parties, at, monkeypatch, stop
):
    def failing_upsert(df):
        raise SimulatedCrash

    tally = LiveTally(spark, at("tally"))
    log = inbox.add_messages(
        [
            message(1, vote("1")),
            message(2, vote("2", "CCC"), 50),
            message(3, vote(None)),
        ]
    )
    tally.follow(log, parties, fast_stream_options(at("checkpoint"))).drain()
    assert_rows_equal(tally.read(), [("Alfa", 2)])

    inbox.add_messages(
        [
            message(4, vote("1", "BBB")),
            message(5, vote("2", "BBB"), 10),
            message(1, vote("1")),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if stop == "before its write":
            patch.setattr(tally.standings, "upsert", failing_upsert)
        tally.follow(
            log, parties, crashing_stream_options(at("checkpoint"), after=1)
        ).drain()
    tally.follow(log, parties, fast_stream_options(at("checkpoint"))).drain()
    assert_rows_equal(tally.read(), [("Alfa", 1), ("Beta Nova", 1)])

    inbox.add_messages(
        [message(6, vote("2", "BBB"), 60), message(7, vote("1", "BBB"), 60)]
    )
    tally.follow(log, parties, fast_stream_options(at("checkpoint"))).drain()
    assert_rows_equal(tally.read(), [("Beta Nova", 2)])

    tally.follow(
        log, parties, replace(fast_stream_options(at("from scratch")), max_batches=1)
    ).drain()
    assert_rows_equal(tally.read(), [("Alfa", 2)])


def test_traffic_windows_include_late_messages_and_ignore_duplicates(spark, inbox, at):
    first_batch = [
        message(1, vote(), 0),
        message(2, "[]", 4.999999),
        message(3, None, 5),
    ]
    log = inbox.add_messages(
        first_batch,
        [message(4, vote(idade="x"), 86400)],
        [message(5, " ", 1), *first_batch],
    )
    traffic = TrafficCounts(spark, at("counts"))
    row_counts = []
    traffic.follow(
        log,
        fast_stream_options(
            at("checkpoint"), lambda batch: row_counts.append(traffic.read().count())
        ),
    ).drain()

    expected = {0: (3, 2), 5: (1, 1), 86400: (1, 0)}
    assert_rows_equal(
        traffic.read(),
        [("t", NOON + timedelta(seconds=s), *n) for s, n in expected.items()],
    )
    assert row_counts == [2, 3, 3]


@pytest.mark.parametrize("loses_blocks", [False, True])
def test_strict_load_restarted_with_many_state_partitions_writes_at_most_one_file_per_core(
    spark, inbox, new_loader, at, monkeypatch, loses_blocks
):
    num_cores = spark.sparkContext.defaultParallelism
    offsets = [n * 2**20 for n in range(20 * num_cores)]
    log = inbox.add_messages(
        [
            *make_vote_messages(*offsets),
            *make_vote_messages(0),
            message(1, vote(sigla="ZZ")),
        ]
    )
    loader = new_loader(fail_on=[Verdict.UNKNOWN_CODE])
    with pytest.raises(RejectedInput, match="'ZZ'"):
        loader.start(
            log,
            replace(
                fast_stream_options(at("checkpoint")), state_partitions=2 * num_cores
            ),
        ).drain()
    assert get_loaded_offsets(loader) == []

    def unpersist_all_rdds(*_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    if loses_blocks:
        monkeypatch.setattr(loader.rejects, "append", unpersist_all_rdds)
    loader.parties = write_parties(at("corrected"), [*PARTIES, ("ZZ", "Zeta")])
    loader.start(log, fast_stream_options(at("checkpoint"))).drain()
    assert get_loaded_offsets(loader) == sorted([1, *offsets])
    assert len(loader.votes.read().inputFiles()) <= num_cores
