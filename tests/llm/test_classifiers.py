import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm import output_codes
from tallyworks.llm.language_id import fit_language_model, identify_languages
from tallyworks.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from tallyworks.llm.training_sample import (
    SampleLimits,
    text_metadata_columns,
    draw_sample,
)
from tallyworks.sources.tables import create_dataframe
from tests.llm.support import (
    assert_keeps_clashing_columns,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

# Synthetic languages in three scripts, each language with its own syllables.
ALPHABETS = ["aeioubdgklmnprst"] * 6 + ["аеиоубвгдклмн", "山川田人大小中日月木"]
SYLLABLES = {
    f"l{index}": [
        "".join(random.Random(f"{index} {n}").choices(letters, k=2)) for n in range(25)
    ]
    for index, letters in enumerate(ALPHABETS)
}


def random_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return create_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, language, 100), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    return fit_language_model(
        make_labelled_df(
            spark, [*rows, (None, "l0"), ("", "l1"), ("unlabelled", None), rows[0]]
        )
    )


@pytest.mark.parametrize("classes", [4, 5, 12, 100])
def test_decode_corrects_bit_errors_below_half_minimum_distance(classes):
    code = output_codes.build_code_matrix(classes)
    num_errors = (output_codes.least_distance(code) - 1) // 2
    flip_mask = np.random.default_rng(0).permuted(
        np.tile(np.arange(code.shape[1]) < num_errors, (classes, 1)), axis=1
    )
    nearest, _, _ = output_codes.decode(
        code, np.full(code.shape, 1 / code.shape[1]), np.where(flip_mask, -code, code)
    )
    assert num_errors >= 1 and nearest.tolist() == list(range(classes))


def test_bit_is_downweighted_for_class_it_misclassifies():
    code = output_codes.build_code_matrix(4)
    margins = np.repeat(code, 50, axis=0)
    margins[:50, 0] *= -1
    weights = output_codes.bit_weights(code, margins, np.repeat(range(4), 50))
    assert weights[0, 0] < weights[0, 1] / 10 and np.allclose(weights[1:], 1 / 7)


def test_identifies_language_of_unseen_short_texts(spark, language_model):
    rng = random.Random(1)
    rows = [
        (random_text(rng, language, 8).upper(), language)
        for language in SYLLABLES
        for _ in range(50)
    ]
    predictions = identify_languages(
        make_labelled_df(spark, rows), language_model
    ).collect()
    assert (
        np.mean(
            [row.lang_pred == row.lang and not row.ambiguous for row in predictions]
        )
        > 0.98
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, language_model
):
    rng = random.Random(2)
    long_text = f"{random_text(rng, 'l0', 50_000)} {random_text(rng, 'l1', 250_000)}"
    rows = [(None, "und"), ("", "und"), (" 12 ½ 😀 ...", "und"), (long_text, "l1")]
    predictions = identify_languages(
        with_clashing_columns(make_labelled_df(spark, rows * 2)), language_model
    ).collect()
    assert all(
        row.lang_pred == row.lang
        and row.ambiguous == (row.lang == "und") == (row.score == 0)
        for row in predictions
    )
    assert_keeps_clashing_columns(predictions)


def test_bilingual_text_is_ambiguous_near_even_split(spark, language_model):
    rng = random.Random(3)
    rows = [
        (n, f"{random_text(rng, 'l0', 10 * n)} {random_text(rng, 'l1', 1000 - 10 * n)}")
        for n in range(101)
    ]
    ambiguous_rows = (
        identify_languages(documents(spark, rows), language_model)
        .filter("ambiguous")
        .collect()
    )
    assert ambiguous_rows and all(30 < row.doc_id < 70 for row in ambiguous_rows)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("abc", "xx")], ("xx", 1.0))]
)
def test_language_model_handles_zero_or_one_class(spark, rows, expected):
    predictions = identify_languages(
        make_labelled_df(spark, [("any text", None)]),
        fit_language_model(make_labelled_df(spark, rows)),
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [expected])


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(f"text {n}", "many") for n in range(2000)] + [("copied", "few")] * 1000
    rows += [(f"{n:099}", "long") for n in range(50)] + [("x" * 10_000, "long")]
    samples = []
    for num_partitions in (1, 5):
        texts = create_dataframe(spark, rows, "text string, label string").repartition(
            num_partitions
        )
        samples.append(
            draw_sample(
                texts.select("label", *text_metadata_columns(col("text"))),
                texts,
                SampleLimits(300, 3000),
            )
        )
    assert samples[0] == samples[1]
    assert Counter(samples[0]["label"].to_pylist()) == {
        "many": 100,
        "few": 1,
        "long": 10,
    }


def test_coordinate_descent_finds_maximum_margin():
    points = np.array([[2.0, 0], [5, 3], [-2, 0], [-4, -1]])
    labels = np.array([1.0, 1, -1, -1])
    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels, 2, cost=100
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.03)


def test_quality_model_generalizes_to_unseen_language(spark):
    rng = random.Random(4)
    # Generate deliberately corrupted synthetic text.
    corruptions = [
        lambda word: f"{word} " * 9,
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} »",
    ]

    def make_corpus(language):
        texts = [random_text(rng, language, 40) for _ in range(120)]
        return [
            text if n % 2 else " ".join(map(corruptions[n % 3], text.split()))
            for n, text in enumerate(texts)
        ]

    labels = [(n, n % 2) for n in range(120)] + [
        (0, None),
        (None, 1),
        (1, 1),
        (2, 7),
        (500, 0),
        (999, 1),
    ]
    docs = documents(
        spark, [*enumerate(make_corpus("l0")), (500, None), (None, "no id")]
    )
    model = fit_quality_model(
        docs, create_dataframe(spark, labels, "doc_id long, quality int")
    )

    rows = [
        *enumerate(make_corpus("l6")),
        (121, random_text(rng, "l0", 300_000)),
        (None, None),
        (None, ""),
    ]
    predictions = score_quality(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert all(row.predicted == row.doc_id % 2 for row in predictions if row.text)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert len({row.score for row in predictions if not row.text}) == 1
    assert_keeps_clashing_columns(predictions)


@pytest.mark.parametrize("marks, predicted", [([], 1), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_quality_model_handles_zero_or_one_class(spark, marks, predicted):
    docs = documents(spark, [(1, "some text"), (2, "other words")])
    model = fit_quality_model(
        docs, create_dataframe(spark, marks, "doc_id long, quality int")
    )
    assert_rows_equal(
        score_quality(docs, model).select("predicted"), [(predicted,)] * 2
    )
