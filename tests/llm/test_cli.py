import pytest

from tallyworks.cli import main
from tallyworks.llm.cli import COMMANDS
from tallyworks.sources.tables import create_dataframe
from tests.llm.support import embeddings, tokenizer_path
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, at):
    """Return a CLI runner that expands `@name` to a path in the test's temporary directory and asserts success."""

    def run_command(command):
        assert (
            main(
                [at(arg[1:]) if arg[0] == "@" else arg for arg in command.split()],
                COMMANDS,
            )
            == 0
        )

    return run_command


def test_page_commands(spark, run, at):
    create_dataframe(
        spark, [(1, "u", "<p>Hello")], "page_id long, url string, html string"
    ).write.parquet(at("pages"))
    run("archive-pages --source @pages --target @archive")
    run("export-warc --source @archive --target @files")
    run("import-warc --source @files --target @again")
    run("extract-text --source @pages --output @texts")
    assert_rows_equal(
        spark.read.parquet(at("again/payloads")).select("payload"), [(b"<p>Hello",)]
    )
    assert_rows_equal(spark.read.parquet(at("texts")), [(1, "u", "Hello", 5)])


def test_document_commands_can_be_chained(spark, run, at):
    rows = [
        (1, "a b c one", "en", 1),
        (2, "a b c one", "en", 1),
        (3, "two a b c", None, None),
    ]
    create_dataframe(
        spark, rows, "doc_id long, text string, lang string, quality int"
    ).write.parquet(at("0"))
    tokenizer_arg = f"--tokenizer {tokenizer_path('byte_bpe_50k.json')}"
    steps = [
        "identify-languages",
        "score-quality --labels @0",
        "drop-near-duplicates",
        "cut-repeats --window 3",
    ]
    for index, step in enumerate(
        [*steps, f"tokenize {tokenizer_arg}", f"detokenize {tokenizer_arg}"]
    ):
        run(f"{step} --source @{index} --output @{index + 1}")
    run(f"pack-sequences {tokenizer_arg} --source @4 --output @sequences")
    actual = spark.read.parquet(at("6")).select(
        "doc_id", "lang_pred", "predicted", "decoded"
    )
    assert_rows_equal(actual, [(1, "en", 1, "one"), (3, "en", 1, "two")])
    assert_rows_equal(
        spark.read.parquet(at("sequences")).select("length", "offsets"), [(4, [0, 2])]
    )


def test_embedding_commands(spark, run, at):
    embeddings(spark, enumerate([[1.0, 0.0], [1.0, 0.25], [0.0, 1.0]])).write.parquet(
        at("vectors")
    )
    run("link-embeddings --source @vectors --output @linked")
    run("search-embeddings --source @vectors --queries @vectors -k 1 --output @found")
    assert_rows_equal(
        spark.read.parquet(at("linked")).select("component_id"), zip([0, 0, 2])
    )
    assert_rows_equal(
        spark.read.parquet(at("found")).select("query_id", "vec_id"),
        [(0, 1), (1, 0), (2, 1)],
    )
