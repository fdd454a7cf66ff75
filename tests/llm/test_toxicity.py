"""Test text normalization and lexicon matching on hand-computed cases, and the trained model on held-out labels.

All toxic examples are synthetic.
"""

from random import Random

import pytest

from reelworks.llm import queries
from reelworks.llm.lexicon import Lexicon, normalize_texts
from reelworks.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_documents,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    with_extra_values,
)
from tests.rows import make_df

LEXICON = Lexicon(
    {"idiot": 1.0, "trash": 0.5, "trash heap": 2.0, "loser*": 0.25},
    ["trash can", "idiot proof"],
)


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT", "1d10t", "іdіоt", "ｉｄｉｏｔ", "id\u200biot", "id\u0336iot", "ΙDΙΟΤ!"],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_texts([disguise]) == [" idiot "]


def test_normalization_preserves_text_and_word_boundaries():
    assert normalize_texts(["a,  b\nc", "", "\0?", "tr@$h 日本"]) == [
        " a b c ",
        " ",
        " ",
        " trash 日本 ",
    ]
    assert normalize_texts(["E\u0301te\u0301"]) == [" été "]
    assert normalize_texts([]) == []


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("idiot idiot", 2.0),
        ("idiotic, an antidiot", 0.0),
        ("l0sers and a 1oser", 0.5),
        ("a closer look", 0.0),
        ("a trash heap", 2.0),
        ("the TRASH-CAN is idiot proof", 0.0),
        ("trash cannot, trash can, idiot", 1.5),
        ("", 0.0),
    ],
)
def test_matches_whole_words_stems_and_phrases_unless_allowlisted(text, evidence):
    assert LEXICON.evidence(*normalize_texts([text])) == evidence


def test_scores_decrease_with_length_and_edge_case_rows_are_non_toxic(spark):
    rows = [
        (1, "idiot 1d10t"),
        (2, f"idiot 1d10t {generate_text(0, 100)}"),
        (3, f"idiot 1d10t {generate_text(0, 5000)}"),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = ToxicityModel(LEXICON)
    scores = [row.score for row in score_documents(docs_df, model).collect()]
    assert 1 > scores[0] > scores[1] > THRESHOLD > scores[2] > scores[3] > 0
    assert scores[3:] == [scores[3]] * len(EDGE_CASE_ROWS)
    assert_rows_equal(
        drop_toxic(docs_df, model), with_extra_values(rows[2:] + EDGE_CASE_ROWS)
    )


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat('idiot', CAST(X'FF' AS STRING), 'idiot') AS text"
    )
    assert drop_toxic(docs_df, ToxicityModel(LEXICON)).isEmpty()


def test_training_learns_stems_and_exceptions_without_overfitting_near_duplicates(
    spark,
):
    rng = Random(0)
    insults = ["grobnik", "grobster", "grobbo", "yuck"]

    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            f"{generate_text(10 * seed + part, 30)} {rng.choice(insults)}"
            for part in range(3)
        )

    toxic_texts = [generate_toxic_text(seed) for seed in range(40)] + [
        f"a rare okapi grazes yuck yuck {seed}" for seed in range(30)
    ]
    clean_texts = [generate_text(1000 + seed, 90) for seed in range(200)] + [
        "the grobschnitt record"
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 0), (-1, 1), (-2, 0), (-4, None), (None, 1), (9999, 1)]
    docs_df = documents(spark, [*enumerate(toxic_texts + clean_texts), *EDGE_CASE_ROWS])
    model = train_toxicity_model(
        docs_df,
        with_conflicting_columns(make_df(spark, labels, doc_id="bigint", toxic="int")),
        ["yuck factor"],
    )

    expected_predictions = {
        "gr0bzilla and GROBMONGER and Grobby": True,
        "yuck, yuck, yuck": True,
        "okapi grazes, okapi grazes, a rare okapi": False,
        "grobschnitt grobschnitt grobschnitt": False,
        "yuck factor, yuck factor, yuck factor": False,
    }
    eval_df = documents(
        spark, [(0, f"{generate_text(5, 60)} {text}") for text in expected_predictions]
    )
    assert [
        row.score >= THRESHOLD for row in score_documents(eval_df, model).collect()
    ] == list(expected_predictions.values())


def test_model_trained_on_empty_input_flags_no_documents(spark, no_documents):
    model = train_toxicity_model(
        no_documents, make_df(spark, [], doc_id="bigint", toxic="int")
    )
    assert score_documents(no_documents, model).collect() == []
    assert drop_toxic(documents(spark, [(1, "idiot")]), model).count() == 1


def test_recall_and_precision_on_held_out_sample(spark, sample):
    labels = dict(stored_rows(sample, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, sample).collect()
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out)
    # Label noise limits recall: 5% of the documents labeled toxic contain no insult.
    assert true_positives > 0.9 * sum(labels[row.doc_id] for row in held_out)
    assert true_positives > 0.97 * sum(row.predicted for row in held_out)


def test_handles_symbols_as_letter_substitutions_or_word_separators(spark):
    texts = ["trash idiot", "tr@$h idiot", "@trash idiot$$$", "trash@idiot"]
    scores = score_documents(
        documents(spark, enumerate(texts)), ToxicityModel(LEXICON)
    ).collect()
    assert [row.score for row in scores] == [scores[0].score] * len(texts)
    assert scores[0].score > THRESHOLD
