"""CLI tests, run in the shared test Spark session. All votes and events are synthetic."""

from pathlib import Path

import pytest

from tallyworks.activity.logins import LiveLoginCounts
from tallyworks.cli import COMMANDS, main
from tallyworks.cli.reports import discover_reports
from tallyworks.ledger.offsets import LEDGER_SCHEMA
from tallyworks.pageviews.rankings import HourlyRanking
from tallyworks.sources.tables import create_dataframe
from tallyworks.views import VIEWS, register_views
from tallyworks.votes.live_tally import LiveTally
from tallyworks.votes.schema import VOTER_SCHEMA
from tallyworks.votes.traffic import TrafficCounts
from tallyworks.votes.voters import VoterTable
from tests.support import Inbox, assert_rows_equal, message, vote, write_parties


@pytest.fixture
def run(spark, at):
    """Provide a CLI runner that expands `@name` to a path in the test's temp directory and returns the exit code."""
    write_parties(at("parties"))
    return lambda command: main(
        [at(arg[1:]) if arg[0] == "@" else arg for arg in command.split()]
    )


def test_count_lines_requires_input_file(capsys):
    assert main(["count-lines"]) == 1
    assert "at least one file" in capsys.readouterr().err


def test_text_commands_print_counts(run, tmp_path, capsys):
    (tmp_path / "b.txt").write_text("star\n" * 1200)
    (tmp_path / "a.txt").write_text("")
    assert run("count-lines @b.txt @a.txt") == 0
    assert capsys.readouterr().out.splitlines() == [
        "### a.txt: count 0",
        "### b.txt: count 1,200",
    ]
    assert run("count-keywords @b.txt --containing star") == 0
    assert "1200" in capsys.readouterr().out


def test_find_lines_matches_keywords_literally(spark, run, at, tmp_path):
    (tmp_path / "a.txt").write_text("a.b\naxb\na.b c\n")
    assert run("find-lines @a.txt --containing a.b --lacking c --output @found") == 0
    assert_rows_equal(spark.read.parquet(at("found")), [("a.txt", "a.b")])


def test_vote_files_are_loaded_and_merged(spark, run, at, capsys):
    inbox = Inbox(at("uploads"))
    inbox.add_lines([vote("1")])
    inbox.add_lines(["{"])
    load_command = (
        "load-vote-files @uploads --parties @parties --target @votes --rejects @rejects"
    )
    assert (
        run(f"{load_command} --strict") == 1
        and "malformed file arrival-2" in capsys.readouterr().err
    )
    assert run(load_command) == 0
    assert_rows_equal(spark.read.parquet(at("votes")), [("1", "F", 30, "Alfa")])

    create_dataframe(
        spark, [("1", "M", 5, "Old"), ("2", "M", 5, "Old")], VOTER_SCHEMA
    ).write.parquet(at("earlier"))
    assert run("import-voters --source @earlier --target @voters") == 0
    assert (
        run(
            "merge-vote-files @uploads --parties @parties --target @voters --rejects @rejects"
        )
        == 0
    )
    assert_rows_equal(
        VoterTable(spark, at("voters")).read(),
        [("1", "F", 30, "Alfa"), ("2", "M", 5, "Old")],
    )


def test_vote_streams_drain_message_log(spark, run, at):
    Inbox(at("log")).add_messages(
        [message(1, vote("1")), message(2, vote("2")), message(3, "{", topic="x")]
    )
    create_dataframe(spark, [("g", "t", [(0, 2, 2)])], LEDGER_SCHEMA).write.parquet(
        at("offsets")
    )
    assert run("import-ledger --source @offsets --target @ledger") == 0
    args_by_job = {
        "votes": "--parties @parties --rejects @r1 --ledger @ledger --group g --strict",
        "voters": "--parties @parties --rejects @r2",
        "tally": "--parties @parties",
        "traffic": "",
    }
    for job, job_args in args_by_job.items():
        stream_args = f"--source @log --topics t --checkpoint @{job}-at --interval 0 --state-partitions 2 --drain"
        assert run(f"stream-{job} {stream_args} --target @{job} {job_args}") == 0
    assert_rows_equal(spark.read.parquet(at("votes")).select("cpf"), [("2",)])
    assert VoterTable(spark, at("voters")).read().count() == 2
    assert_rows_equal(LiveTally(spark, at("tally")).read(), [("Alfa", 2)])
    assert run("show tally --source @tally --output @standings") == 0
    assert_rows_equal(spark.read.parquet(at("standings")), [("Alfa", 2)])
    assert_rows_equal(
        TrafficCounts(spark, at("traffic")).read().select("messages"), [(2,)]
    )

    loader_args = "--parties @parties --target @caught --rejects @r3 --checkpoint @c --interval 0.1"
    assert run(f"catch-up-votes --source @log {loader_args} --state-partitions 2") == 0
    assert spark.read.parquet(at("caught")).count() == 2


def test_rejects_invalid_source_options(run, capsys):
    assert (
        run("stream-traffic --kafka broker.invalid:9092 --checkpoint @c --target @out")
        == 1
    )
    assert "give --topics" in capsys.readouterr().err
    assert (
        run("stream-traffic --source @log --cap 5 --checkpoint @c --target @out") == 1
    )
    assert "--cap needs --kafka" in capsys.readouterr().err


def test_voter_stream_starts_from_reset_consumer_group_offsets(spark, run, at):
    Inbox(at("log")).add_messages(
        [message(offset, vote(str(offset)), second=offset) for offset in range(4)]
    )
    assert (
        run("reset-offsets --source @log --target @ledger --time 2024-05-19T12:00:02")
        == 0
    )
    stream_args = "--source @log --interval 0 --state-partitions 2 --drain"
    table_args = (
        "--parties @parties --target @voters --rejects @rejects --ledger @ledger"
    )
    assert (
        run(f"stream-voters {stream_args} --checkpoint @c {table_args} --strict") == 0
    )
    assert_rows_equal(VoterTable(spark, at("voters")).read().select("cpf"), zip("23"))
    assert run(f"stream-ranges {stream_args} --checkpoint @d --target @ranges") == 0
    assert_rows_equal(
        spark.read.parquet(at("ranges")).select("offsets", "messages"), [("0:0", 4)]
    )


def test_page_view_commands(spark, run, at):
    Inbox(at("dumps")).add_lines(
        ["en B 9 0", "de C 5 0", "en A 1 0"], "dump_hour=2024-05-06 00%3A00%3A00"
    )
    assert run("load-pageviews --source @dumps --target @typed") == 0
    assert run("export-pageviews --source @dumps --target @sorted --prefix en") == 0
    assert (
        run(
            "stream-pageviews --source @dumps --target @top --checkpoint @c --interval 0 --drain"
        )
        == 0
    )
    assert run("top-pageviews @dumps --domain de --articles --output @best") == 0
    assert_rows_equal(spark.read.parquet(at("best")), [(1, "de", "C", 5, 0)])
    assert spark.read.parquet(at("typed")).count() == 3
    assert_rows_equal(spark.read.parquet(at("sorted")).select("page_name"), zip("AB"))
    assert_rows_equal(
        HourlyRanking(spark, at("top")).read().select("place", "page_name"),
        [(1, "B"), (2, "A")],
    )


def test_event_commands(spark, run, at):
    line = (
        '{"id": "1", "actor": {"login": "ann"}, "created_at": "2024-05-06T00:42:13Z"}'
    )
    Inbox(at("archive")).add_lines([line, line])
    create_dataframe(
        spark, [(1, line), (2, "{")], "line_id long, line string"
    ).write.parquet(at("lines"))
    assert run("top-logins @archive --output @top") == 0
    assert (
        run(
            "stream-logins --source @archive --target @live --checkpoint @c --interval 0 --drain"
        )
        == 0
    )
    assert run("load-events --source @lines --target @events --rejects @invalid") == 0
    assert_rows_equal(spark.read.parquet(at("top")), [(1, "ann", 2)])
    assert_rows_equal(LiveLoginCounts(spark, at("live")).read(), [("ann", 1)])
    assert (
        spark.read.parquet(at("events")).count()
        == spark.read.parquet(at("invalid")).count()
        == 1
    )


def test_reports_are_documented_and_run_by_name(spark, run, at, data_dir):
    assert all(report.__doc__ for report in discover_reports().values())
    assert run(f"report votes.party_names --data {data_dir} --output @names") == 0
    assert spark.read.parquet(at("names")).columns == ["sigla", "partido", "names"]


def test_job_docs_list_every_command_and_report():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    names = [*discover_reports(), *(job.__name__.replace("_", "-") for job in COMMANDS)]
    assert [name for name in names if f"`{name}`" not in job_docs] == []


def test_reports_support_parameters_and_explain_plans(spark, run, at, data_dir, capsys):
    assert run("list-reports") == 0
    assert (
        "people.in_age_range older_than=25 younger_than=50" in capsys.readouterr().out
    )
    assert (
        run(
            f"report people.in_age_range --data {data_dir} --set older_than=29 younger_than=31 --output @out"
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(at("out")).select("age").distinct(), [(30,)])
    assert (
        run(f"report ledger.group_ranges --data {data_dir} --set group=it's --explain")
        == 0
    )
    assert "EqualTo(nom_grpo,it's)" in capsys.readouterr().out
    assert run(f"report ledger.group_ranges --data {data_dir} --set colour=red") == 1


def test_sql_command_queries_typed_views_and_binds_parameters(spark, at, data_dir):
    query = "SELECT name, age FROM people WHERE gender = :g AND age = (SELECT max(age) FROM people WHERE gender = :g)"
    assert (
        main(
            ["sql", query, "--data", data_dir, "--set", "g=F", "--output", at("oldest")]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(at("oldest")),
        discover_reports()["people.oldest_women"](spark, data_dir),
    )
    assert not any(spark.table(view).isEmpty() for view in VIEWS)


def test_register_views_skips_missing_tables(spark, at, tmp_path):
    write_parties(at("parties.parquet"))
    assert register_views(spark, str(tmp_path)) == ["parties"]


def test_json_file_commands(spark, run, at):
    Inbox(at("in")).add_lines(
        ['{"name": "Ana", "address": {"zip": "01"}, "title": "T", "price": 10}']
    )
    assert run("describe-json @in --output @fields") == 0
    assert run("load-people @in --with-address --output @people") == 0
    assert run("discount-music @in --factor 0.5 --output @music") == 0
    expected_fields = [
        ("address.zip", "string"),
        ("name", "string"),
        ("price", "bigint"),
        ("title", "string"),
    ]
    assert_rows_equal(spark.read.parquet(at("fields")), expected_fields)
    assert_rows_equal(
        spark.read.parquet(at("people")).select("name", "address.zip"), [("Ana", "01")]
    )
    assert_rows_equal(spark.read.parquet(at("music")), [("T", None, None, 5.0)])


def test_rejected_votes_are_reloaded_after_party_code_is_registered(spark, run, at):
    spark.read.parquet(at("parties")).write.parquet(at("codes"))
    Inbox(at("log")).add_messages(
        [message(1, vote("1")), message(2, vote("2", "NEW"))], [message(3, vote("3"))]
    )
    table_args = "--parties @codes --target @votes --rejects @rejects"
    single_batch_args = "--checkpoint @c --interval 0 --state-partitions 2 --files-per-batch 1 --max-batches 1"
    assert run(f"stream-votes --source @log {table_args} {single_batch_args}") == 0
    assert run("register-codes --source @rejects --parties @codes") == 0
    assert run(f"reload-rejects {table_args}") == 0
    assert_rows_equal(
        spark.read.parquet(at("votes")).select("cpf", "partido"),
        [("1", "Alfa"), ("2", "PENDENTE")],
    )


def test_drain_messages_respects_batch_size_cap(spark, run, at):
    Inbox(at("log")).add_messages([message(offset, None) for offset in range(3)])
    assert (
        run(
            "drain-messages --source @log --target @out --cap 2 --checkpoint @c --interval 0"
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(at("out")).select("msg_offset", "batch_no"),
        [(0, 0), (1, 0), (2, 1)],
    )
