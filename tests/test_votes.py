"""Tests for validating, loading and tallying votes. All IDs, parties and malformed inputs are synthetic."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.message_log import MESSAGE_SCHEMA
from tallyworks.votes import audits, queries, share_model, tally
from tallyworks.votes.files import validate_files, get_file_verdicts, load_files
from tallyworks.votes.messages import validate_messages
from tallyworks.votes.parties import build_party_lookup, party_names
from tallyworks.votes.schema import VOTER_SCHEMA, VOTERS, RejectedInput
from tallyworks.votes.voters import VoterTable
from tests.support import NOON, PARTIES, assert_rows_equal, message, vote


@pytest.fixture(scope="module")
def party_table(spark):
    return create_dataframe(
        spark, PARTIES + PARTIES[:1], "sigla string, partido string"
    )


@pytest.fixture(scope="module")
def parties(party_table):
    return build_party_lookup(party_table)


def make_files_df(spark, bodies, minutes=None):
    rows = [
        (name, NOON + timedelta(minutes=(minutes or {}).get(name, 0)), body)
        for name, body in bodies.items()
    ]
    return create_dataframe(
        spark, rows, "file_name string, arrived_at timestamp_ntz, body string"
    )


def format_json_array(*elements):
    return "[\r\n" + ",\n".join(elements) + "\n]\n"


def test_party_names_returns_max_name_per_code(party_table):
    assert_rows_equal(
        party_names(party_table),
        [("AAA", "Alfa", 1), ("BBB", "Beta Nova", 2), ("CCC", "Alfa", 1)],
    )


def test_message_verdicts(spark, parties):
    null_fields = (None,) * 4
    cases = [
        (vote(), "ok", "1", "F", 30, "AAA"),
        (f" {vote(cpf=12, idade=None, extra=[1])} tail", "ok", "12", "F", None, "AAA"),
        (None, "empty", *null_fields),
        (" \t", "empty", *null_fields),
        (vote()[:-1], "malformed", *null_fields),
        (format_json_array(vote()), "malformed", *null_fields),
        ("12", "malformed", *null_fields),
        *(
            (vote(idade=age, sigla="?"), "mistyped", *null_fields)
            for age in ("33", 33.5, True, 2**31, "", [1])
        ),
        ("{}", "no_code", *null_fields),
        (vote(sigla=None), "no_code", "1", "F", 30, None),
        *(
            (vote(sigla=code), "unknown_code", "1", "F", 30, code)
            for code in ("aaa", "AAA ", "NNN", "")
        ),
    ]
    messages = [message(offset, case[0]) for offset, case in enumerate(cases)]
    actual_df = validate_messages(
        create_dataframe(spark, messages + messages[:3], MESSAGE_SCHEMA), parties
    ).drop("topic", "part_no")
    assert_rows_equal(
        actual_df, [(offset, *case[1:]) for offset, case in enumerate(cases)]
    )


@pytest.mark.parametrize(
    "value, verdict", [("{", "malformed"), (vote(idade="33"), "mistyped")]
)
def test_strict_validation_raises_even_on_count(spark, parties, value, verdict):
    non_fatal_messages = [
        message(1, vote()),
        message(2, None),
        message(3, vote(sigla="?")),
    ]
    assert (
        validate_messages(
            create_dataframe(spark, non_fatal_messages, MESSAGE_SCHEMA),
            parties,
            strict=True,
        ).count()
        == 3
    )
    with pytest.raises(PySparkException, match=f"{verdict} in message t/0/9"):
        validate_messages(
            create_dataframe(
                spark, [*non_fatal_messages, message(9, value)], MESSAGE_SCHEMA
            ),
            parties,
            True,
        ).count()


def test_file_verdicts(spark, parties):
    cases = {
        "one": (vote(), "ok", 1),
        "only the first value": (vote() + vote(sigla="?"), "ok", 1),
        "repeats and gaps": (
            format_json_array(vote(), vote(), '{"sigla": "BBB"}'),
            "ok",
            3,
        ),
        "no votes": ("[]", "ok", 0),
        "nothing": ("", "empty", 0),
        "blank": (" \r\n", "empty", 0),
        "cut": (format_json_array(vote())[:-3], "malformed", None),
        "bad escape": ('{"cpf": "1\\q, "sigla": "AAA"}', "malformed", None),
        "scalar": ('"votes"', "malformed", None),
        **{
            f"holds {non_object}": (
                format_json_array(vote(idade="x"), non_object),
                "malformed",
                None,
            )
            for non_object in ("7", "null", '"{}"', "[]")
        },
        "text age": (
            format_json_array(vote(sigla="?"), vote(idade="33"), vote(idade=None)),
            "mistyped",
            3,
        ),
        "nameless code": (
            format_json_array(vote(), vote(sigla="NNN")),
            "unknown_code",
            2,
        ),
        "no code": (format_json_array(vote(), "{}"), "unknown_code", 2),
    }
    actual_df = get_file_verdicts(
        validate_files(
            make_files_df(spark, {name: case[0] for name, case in cases.items()}),
            parties,
        )
    )
    assert_rows_equal(actual_df, [(name, *case[1:]) for name, case in cases.items()])


def test_load_files_is_all_or_nothing_per_file_and_appends(spark, parties, at):
    valid_body = format_json_array(vote(), vote(), '{"sigla": "BBB"}')
    files_df = make_files_df(
        spark,
        {
            "good": valid_body,
            "bad": format_json_array(vote("2"), vote(sigla="?")),
            "empty": "",
        },
    )
    for _ in range(2):
        load_files(files_df, parties, at("votes"), at("report"))
    expected_votes = [
        ("1", "F", 30, "Alfa"),
        ("1", "F", 30, "Alfa"),
        (None, None, 0, "Beta Nova"),
    ]
    assert_rows_equal(spark.read.parquet(at("votes")), expected_votes * 2)
    assert_rows_equal(
        spark.read.parquet(at("report")), [("bad", "unknown_code", 2)] * 2
    )


def test_strict_load_writes_nothing_if_any_file_is_invalid(
    spark, parties, at, tmp_path
):
    with pytest.raises(RejectedInput, match="malformed file bad"):
        load_files(
            make_files_df(spark, {"good": vote(), "bad": "{"}),
            parties,
            at("votes"),
            at("report"),
            strict=True,
        )
    assert not (tmp_path / "votes").exists()


def test_merge_files_keeps_latest_vote_per_voter(spark, parties, at):
    voters = VoterTable(spark, at("voters"))
    voters.add_earlier_poll(
        create_dataframe(
            spark, [("1", "M", 70, "Old"), ("01", None, None, None)], VOTER_SCHEMA
        )
    )
    bodies = {
        "a late": format_json_array(
            vote("1"), '{"cpf": "1", "sigla": "BBB"}', vote(None)
        ),
        "b": format_json_array(vote("1"), vote("2", "BBB")),
        "c": vote("2", idade=31),
        "d broken": format_json_array(vote("3"), "7"),
    }
    files_df = make_files_df(spark, bodies, minutes={"a late": 5})
    expected = [
        ("1", None, 0, "Beta Nova", "updated"),
        ("2", "F", 31, "Alfa", "inserted"),
    ]
    expected.append(("01", None, None, None, "kept"))
    assert_rows_equal(voters.merge_files(files_df, parties, at("report")), expected)
    assert_rows_equal(
        spark.read.parquet(at("report")),
        [("d broken", "malformed", None), ("a late", "no_cpf", 1)],
    )

    for replayed_df in (files_df, files_df.filter("file_name = 'b'")):
        voters.merge_files(replayed_df, parties, at("report"))
        assert_rows_equal(voters.read(), [row[:4] for row in expected])


def test_tally_prefers_messages_over_files_and_lists_every_party(spark, parties):
    messages = [
        message(1, vote("1", "CCC"), second=9),
        message(2, vote("1", "BBB")),
        message(3, vote(None, "BBB")),
    ]
    files_df = make_files_df(
        spark,
        {"late": format_json_array(vote("1", "BBB"), vote("2"))},
        minutes={"late": 600},
    )
    choices_df = tally.resolve_voter_choices(
        create_dataframe(spark, messages, MESSAGE_SCHEMA), files_df, parties
    )
    assert_rows_equal(
        tally.tally(choices_df, parties), [("Alfa", 2, 1.0), ("Beta Nova", 0, 0.0)]
    )
    assert_rows_equal(
        tally.tally(choices_df.limit(0), parties),
        [("Alfa", 0, None), ("Beta Nova", 0, None)],
    )


def test_station_winners_include_ties_and_null_station(spark, parties):
    codes_by_station = {
        None: ["AAA", "BBB"],
        "st": ["AAA", "CCC", "BBB"],
        "idle": ["?"],
    }
    station_votes = [
        (station, code)
        for station in codes_by_station
        for code in codes_by_station[station]
    ]
    messages = [
        message(offset, vote(sigla=code), key=station)
        for offset, (station, code) in enumerate(station_votes)
    ]
    winners_df = tally.get_station_winners(
        create_dataframe(spark, messages + [messages[4]] * 3, MESSAGE_SCHEMA), parties
    )
    assert_rows_equal(
        winners_df,
        [(None, "Alfa", 1, 2), (None, "Beta Nova", 1, 2), ("st", "Alfa", 2, 3)],
    )


def test_partition_health_detects_late_messages_across_large_offset_gaps(spark):
    seconds_by_offset = {
        5: 1000,
        6: 940,
        7: 939,
        2**16: 2000,
        2**16 + 1: 1999,
        2**41: 0,
    }
    messages = [
        message(offset, None, second) for offset, second in seconds_by_offset.items()
    ]
    health_df = audits.compute_partition_health(
        create_dataframe(
            spark, [*messages, *messages[:2], message(0, "", part=1)], MESSAGE_SCHEMA
        )
    )
    assert_rows_equal(
        health_df, [("t", 0, 6, 2, 5, 2**41, 2, 2), ("t", 1, 1, 0, 0, 0, 0, 0)]
    )


def test_reconciliation_extracts_ids_from_invalid_votes_but_not_malformed_json(spark):
    mixed_body = format_json_array(
        vote("1", idade="x"),
        "7",
        "null",
        '"{\\"cpf\\": \\"8\\"}"',
        '[{"cpf": "9"}]',
        '{"cpf": 2}',
    )
    files_df = make_files_df(
        spark, {"mixed": mixed_body, "cut": format_json_array(vote("7"))[:-3]}
    )
    messages_df = create_dataframe(
        spark,
        [message(1, vote("2", "?")), message(2, vote(None)), message(3, "{")],
        MESSAGE_SCHEMA,
    )
    voters_df = create_dataframe(spark, zip(["2", "02", "3"]), "cpf string")
    expected = [(True, False, False, 1), (True, True, True, 1), (False, False, True, 2)]
    assert_rows_equal(
        audits.reconcile_sources(files_df, messages_df, voters_df), expected
    )


def test_fitted_shares_vary_with_age_and_exclude_invalid_voters(spark):
    rows = [("F", 20, "Young")] * 300 + [("M", 80, "Old")] * 300
    rows += [
        ("f", 20, "Odd"),
        ("F", 0, "Odd"),
        ("F", None, "Odd"),
        ("M", 101, "Odd"),
        ("F", 20, None),
    ]
    shares_df = share_model.fit_shares(
        create_dataframe(spark, rows, "genero string, idade int, partido string")
    )
    shares = {row[:3]: row.probability for row in shares_df.collect()}
    assert len(shares) == 2 * 85 * 2 and min(shares.values()) > 0
    assert shares["F", 20, "Young"] > 0.9 and shares["M", 80, "Old"] > 0.9


def test_share_model_outperforms_overall_share_baseline_on_holdout_set(
    spark, data_dir, duck
):
    shares_df = queries.party_shares(spark, data_dir)
    probability_sums = (
        shares_df.groupBy("genero", "idade").agg(F.sum("probability")).collect()
    )
    assert [row[2] for row in probability_sums] == pytest.approx([1] * 170, abs=1e-9)

    party_counts = duck.sql(
        """SELECT count(*) FILTER (cpf[-1] NOT IN ('0', '1')) AS trained, count(*) - trained FROM voters
        WHERE genero IN ('F', 'M') AND idade BETWEEN 16 AND 100 AND partido IS NOT NULL
        GROUP BY partido HAVING trained > 0"""
    ).fetchall()
    train_count, holdout_count = map(sum, zip(*party_counts))
    baseline_loss = (
        sum(-math.log(n / train_count) * m for n, m in party_counts) / holdout_count
    )
    holdout_df = VOTERS.read(spark, data_dir).filter(share_model.is_held_out())
    metrics = share_model.log_loss(shares_df, holdout_df).first()
    assert metrics.voters == holdout_count
    assert metrics.loss < 0.99 * baseline_loss
