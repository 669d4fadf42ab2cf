"""Test each JSON reader against a pure-Python reference implementation on thousands of fuzzed synthetic inputs."""

import pytest
from pyspark.sql.functions import col, inline, length
from pyspark.sql.types import StructType

from tallyworks.activity import events, logins
from tallyworks.functions.json import parse_array_permissive
from tallyworks.music.catalogue import ITEM_SCHEMA, read_catalogue
from tallyworks.people.register import RESIDENT_SCHEMA
from tallyworks.sources.json_lines import (
    infer_schema,
    read_with_schema,
    describe_schema,
)
from tallyworks.sources.tables import create_dataframe
from tallyworks.streaming.message_log import MESSAGE_SCHEMA
from tallyworks.votes.audits import reconcile_sources
from tallyworks.votes.files import validate_files, get_file_verdicts, extract_file_votes
from tallyworks.votes.messages import validate_messages
from tallyworks.votes.parties import build_party_lookup
from tallyworks.votes.schema import VOTE_SCHEMA, VOTER_SCHEMA
from tests.plain_json import (
    JsonFuzzer,
    first_value,
    is_blank,
    coerce_to_type,
    infer_schema_leaves,
    get_text_field,
)
from tests.support import assert_rows_equal, message

SAMPLE_VOTE = {"cpf": "007", "genero": "F", "idade": 30, "sigla": "AAA"}
SAMPLE_RESIDENT = {
    "name": "Ana",
    "gender": "F",
    "age": 41,
    "address": {"city": "C", "state": "S", "zip": "01"},
}
SAMPLE_ITEM = {
    "title": "T",
    "artist": "A",
    "category": "Pop",
    "price": 9.5,
    "tags": ["a", "b"],
}
SAMPLE_COMMIT = {"sha": "0a", "author": {"name": "N"}, "message": "m"}
SAMPLE_PUSH_EVENT = {
    "type": "PushEvent",
    "actor": {"id": 1, "login": "ann"},
    "repo": {"name": "r"},
    "payload": {"commits": [SAMPLE_COMMIT, SAMPLE_COMMIT]},
}


@pytest.fixture(scope="module")
def parties(spark):
    return build_party_lookup(
        create_dataframe(spark, [("AAA", "Alfa")], "sigla string, partido string")
    )


@pytest.fixture
def as_file(tmp_path):
    def write_lines(lines):
        (tmp_path / "lines.json").write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path)

    return write_lines


def reference_records(lines, schema):
    null_row = (None,) * len(schema)
    return [
        coerce_to_type(first_value(line), schema) or null_row
        for line in lines
        if not is_blank(line)
    ]


def reference_verdict(value):
    if not isinstance(value, dict):
        return "malformed"
    _, _, age, party_code = coerce_to_type(value, VOTE_SCHEMA)
    if age is None and value.get("idade") is not None:
        return "mistyped"
    return {None: "no_code", "AAA": "ok"}.get(party_code, "unknown_code")


def parse_elements(body):
    value = first_value(body)
    return value if isinstance(value, list) else [value]


def test_read_with_schema_matches_reference(spark, as_file):
    lines = JsonFuzzer(1).texts(SAMPLE_RESIDENT, 3000)
    assert_rows_equal(
        read_with_schema(spark, as_file(lines), RESIDENT_SCHEMA),
        reference_records(lines, RESIDENT_SCHEMA),
    )


def test_very_long_values_are_not_truncated(spark, as_file):
    line = f'{{"name": "{"x" * 21_000_000}", "age": {"1" * 1500}, "gender": "F"}}'
    result_df = read_with_schema(spark, as_file([line]), RESIDENT_SCHEMA).select(
        length("name"), "age", "gender"
    )
    assert_rows_equal(result_df, [(21_000_000, None, "F")])


def test_unknown_fields_are_ignored_regardless_of_depth_or_name_length(spark, as_file):
    nested_array = "[" * 20_000 + "]" * 20_000
    long_name = "k" * 60_000
    input_dir = as_file(
        [
            f'{{"x": {nested_array}, "title": "a"}}',
            f'{{"{long_name}": 1, "title": "{long_name}"}}',
        ]
    )
    for items_df in (
        read_with_schema(spark, input_dir, ITEM_SCHEMA),
        read_catalogue(spark, input_dir),
    ):
        assert_rows_equal(items_df.select("title"), [("a",), (long_name,)])


def test_numeric_literals_in_string_fields_are_preserved(spark, as_file, parties):
    literals = [
        "1.50",
        "1e3",
        "12345678.5",
        "-0",
        "0",
        "1.1",
        "1.10",
        "1E+999",
        "12345678901234567890123",
    ]
    literals += ["[1.50]", "[7,-0]", '{"a":[1e3,"1e3"],"2.50":1E+999}', '["1.50"]']
    residents = [
        f'{{"name": "1.50 \\" 2.0", "age": 7, "address": {{"zip": {literal}}}}}'
        for literal in literals
    ]
    result_df = read_with_schema(spark, as_file(residents), RESIDENT_SCHEMA).select(
        "name", "age", "address.zip"
    )
    assert_rows_equal(result_df, [('1.50 " 2.0', 7, literal) for literal in literals])

    votes = [
        f'{{"cpf": {literal}, "idade": 30, "sigla": "AAA"}}' for literal in literals
    ]
    log_df = create_dataframe(
        spark,
        [message(offset, text) for offset, text in enumerate(votes)],
        MESSAGE_SCHEMA,
    )
    files_df = create_dataframe(
        spark, [("a", f"[{','.join(votes)}]")], "file_name string, body string"
    )
    for votes_df in (
        validate_messages(log_df, parties),
        extract_file_votes(validate_files(files_df, parties), parties),
    ):
        assert_rows_equal(
            votes_df.select("cpf", "idade"), [(literal, 30) for literal in literals]
        )
    voters_df = create_dataframe(spark, zip(literals), "cpf string")
    assert_rows_equal(
        reconcile_sources(files_df, log_df, voters_df),
        [(True, True, True, len(literals))],
    )


def test_numeric_literal_is_preserved_after_large_string_array(spark, as_file):
    tags = ",".join(['"-1.0"'] * 200_000)
    line = f'{{"tags": [{tags}], "title": "[1.5]", "artist": 2.50}}'
    assert_rows_equal(
        read_with_schema(spark, as_file([line]), ITEM_SCHEMA).select("title", "artist"),
        [("[1.5]", "2.50")],
    )


def test_read_catalogue_matches_reference(spark, as_file):
    lines = JsonFuzzer(2).texts(SAMPLE_ITEM, 3000)
    assert_rows_equal(
        read_catalogue(spark, as_file(lines)), reference_records(lines, ITEM_SCHEMA)
    )


def test_login_is_parsed_when_other_event_fields_are_invalid(spark, as_file):
    lines = JsonFuzzer(3).texts(SAMPLE_PUSH_EVENT, 3000)
    expected = [
        (get_text_field(first_value(line), "actor.login"),)
        for line in lines
        if not is_blank(line)
    ]
    assert_rows_equal(
        logins.register_archive_view(spark, as_file(lines)).select("actor.login"),
        expected,
    )


def test_explode_commits_matches_reference(spark):
    lines = JsonFuzzer(4, rate=0.06).texts(SAMPLE_PUSH_EVENT, 3000)
    expected = []
    for line_id, event in enumerate(map(first_value, lines)):
        payload = (
            event.get("payload")
            if get_text_field(event, "type") == "PushEvent"
            else None
        )
        commits = payload.get("commits") if isinstance(payload, dict) else None
        if isinstance(commits, list) and all(
            isinstance(commit, dict) for commit in commits
        ):
            for position, commit in enumerate(commits, 1):
                fields = (
                    get_text_field(commit, path)
                    for path in ("sha", "author.name", "message")
                )
                expected.append(
                    (line_id, position, get_text_field(event, "repo.name"), *fields)
                )
    assert_rows_equal(
        events.explode_commits(
            create_dataframe(spark, enumerate(lines), "line_id long, line string")
        ),
        expected,
    )


def test_validate_messages_matches_reference(spark, parties):
    payloads = JsonFuzzer(5).texts(SAMPLE_VOTE, 3000)
    expected = []
    for offset, text in enumerate(payloads):
        verdict = "empty" if is_blank(text) else reference_verdict(first_value(text))
        is_parsed = verdict in ("ok", "no_code", "unknown_code")
        expected.append(
            (
                "t",
                0,
                offset,
                verdict,
                *(
                    coerce_to_type(first_value(text), VOTE_SCHEMA)
                    if is_parsed
                    else [None] * 4
                ),
            )
        )
    log_df = create_dataframe(
        spark,
        [message(offset, text) for offset, text in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    assert_rows_equal(validate_messages(log_df, parties), expected)


def test_validate_files_matches_reference(spark, parties):
    bodies = JsonFuzzer(6, rate=0.05).texts([SAMPLE_VOTE] * 3, 3000) + JsonFuzzer(
        7
    ).texts(SAMPLE_VOTE, 1000)
    expected_verdicts, expected_votes = [], []
    for name, body in enumerate(bodies):
        elements = [] if is_blank(body) else parse_elements(body)
        element_verdicts = {
            reference_verdict(element).replace("no_code", "unknown_code")
            for element in elements
        }
        errors = [
            verdict
            for verdict in ("malformed", "mistyped", "unknown_code")
            if verdict in element_verdicts
        ]
        verdict = [*errors, "empty" if is_blank(body) else "ok"][0]
        expected_verdicts.append(
            (name, verdict, None if verdict == "malformed" else len(elements))
        )
        for cpf, gender, age, _ in (
            []
            if errors
            else (coerce_to_type(element, VOTE_SCHEMA) for element in elements)
        ):
            expected_votes.append((cpf, gender, age or 0, "Alfa"))

    validated_df = validate_files(
        create_dataframe(spark, enumerate(bodies), "file_name long, body string"),
        parties,
    )
    assert_rows_equal(get_file_verdicts(validated_df), expected_verdicts)
    assert_rows_equal(
        extract_file_votes(validated_df, parties).select(*VOTER_SCHEMA.names),
        expected_votes,
    )


def test_parse_array_permissive_extracts_objects_from_mixed_arrays(spark):
    bodies = JsonFuzzer(8).texts([SAMPLE_VOTE] * 3, 3000) + JsonFuzzer(9).texts(
        SAMPLE_VOTE, 500
    )
    ids = [
        (name, get_text_field(element, "cpf"))
        for name, body in enumerate(bodies)
        for element in parse_elements(body)
    ]
    files_df = create_dataframe(spark, enumerate(bodies), "name long, body string")
    result_df = files_df.select(
        "name",
        inline(parse_array_permissive(col("body"), StructType([VOTE_SCHEMA["cpf"]]))),
    )
    assert_rows_equal(
        result_df.dropna(), [(name, cpf) for name, cpf in ids if cpf is not None]
    )


@pytest.mark.parametrize("seed", range(12))
def test_infer_schema_matches_reference(spark, seed):
    lines = JsonFuzzer(seed).texts(
        {
            **SAMPLE_PUSH_EVENT,
            "item": SAMPLE_ITEM,
            "people": [SAMPLE_RESIDENT, SAMPLE_RESIDENT],
        },
        1 + seed,
    )
    objects = [value for value in map(first_value, lines) if isinstance(value, dict)]
    schema = infer_schema(create_dataframe(spark, zip(lines), "line string"))
    assert_rows_equal(describe_schema(spark, schema), infer_schema_leaves(objects))
