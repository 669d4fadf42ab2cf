import random

import pytest

import corpus_pipeline
from tallyworks.llm.queries import read_table
from tallyworks.plans.explain import get_physical_operators
from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import create_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import make_empty_data_dir


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, data_dir, duck
):
    clean_texts = duck.sql(
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en'"
    )
    words = [
        word for (text,) in sorted(clean_texts.fetchall()) for word in text.split()
    ]
    rng = random.Random(0)

    def generate_text(num_words):
        return " ".join(rng.choices(words, k=num_words))

    # All injected documents are synthetic, and some are deliberately corrupted.
    original = generate_text(300)
    passage = generate_text(60)
    prefix = f"{generate_text(50)} Last."
    injected = {
        -1: None,
        -2: "",
        -3: "12 34 !!",
        -4: "the " * 200,
        -6: original,
        -5: f"{original} more",
    }
    injected |= {
        -7: f"{prefix} {passage}",
        -8: f"{passage} {generate_text(80)}",
        -9: passage,
    }
    injected |= {-10: generate_text(200_000), -11: generate_text(90)}
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (-11, injected[-11])]
    ]
    docs = read_table(spark, data_dir, "documents")
    docs = with_clashing_columns(docs.union(create_dataframe(spark, rows, docs.schema)))
    docs = docs.withColumns(
        {
            name: docs["source"]
            for name in ("score", "ambiguous", "predicted", "n_words")
        }
    )

    docs, expected_dtypes, remaining_ids = materialize(docs), docs.dtypes, set(injected)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{-1, -2, -3}, {-4}, {-5}, {-9}]
    ):
        input_count = docs.count()
        result = stage(spark, docs, data_dir)
        assert get_physical_operators(result).count("ArrowEvalPython") <= 1
        docs = materialize(result)
        remaining_ids -= dropped_ids
        assert {
            row.doc_id for row in docs.filter("doc_id < 0").select("doc_id").collect()
        } == remaining_ids
        assert docs.dtypes == expected_dtypes and docs.count() > 0.8 * input_count

    retained_rows = (
        docs.filter("doc_id IN (-6, -7, -10, -11)")
        .orderBy("doc_id")
        .select("text", "n_chars")
        .collect()
    )
    assert retained_rows == [
        (injected[-11], None),
        (injected[-10], None),
        (prefix, len(prefix)),
        (original, None),
    ]
    assert docs.filter("score IS DISTINCT FROM source").isEmpty()
    assert (
        corpus_pipeline.pack_into_sequences(spark, docs, data_dir)
        .filter("piece = 0")
        .count()
        == docs.count()
    )


@pytest.mark.parametrize("is_empty", [True, False])
def test_full_pipeline_outputs_pieces_for_retained_documents(
    spark, data_dir, tmp_path, is_empty
):
    input_dir = make_empty_data_dir(data_dir, tmp_path) if is_empty else data_dir
    input_count = read_table(spark, input_dir, "documents").count()
    assert (
        0.7 * input_count
        <= corpus_pipeline.run_pipeline(spark, input_dir).filter("piece = 0").count()
        <= 0.9 * input_count
    )
