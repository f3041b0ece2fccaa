"""Tests for the GRU's gradients and for language identification on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    add_documents,
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tillhouse.llm.gru import (
    PADDING,
    Network,
    compute_gradients,
    init_network,
    predict_probabilities,
    to_windows,
)
from tillhouse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    label_language_spans,
)
from tillhouse.llm.queries import document_languages

# Alphabets of three synthetic languages.
LETTERS = {"early": "abcdefghi", "late": "rstuvwxyz", "greek": "αβγδεζηθ"}


def make_labelled_rows(seed: int, rows_per_lang: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, random_text(rng, 40, LETTERS[lang]), lang)
        for doc_id, lang in enumerate([*LETTERS] * rows_per_lang)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(None, None, "early"), (1, "123", "digits"), (2, "no label", None)]
    return fit_language_model(
        documents(spark, make_labelled_rows(1, 20) + unusable_rows), updates=60
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(weights.astype(float) for weights in init_network(4, 3, rng)))
    symbols = to_windows([b"abracadabra" * 14, b"cab"])[0]
    labels = np.array([0, 0, 2])

    def loss(perturbed: Network) -> float:
        return -np.log(
            predict_probabilities(perturbed, symbols)[:, labels, range(3)][
                symbols != PADDING
            ]
        ).mean()

    for name, weights, gradient in zip(
        Network._fields, network, compute_gradients(network, symbols, labels)
    ):
        step = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + sign * step})) for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = init_network(8, 2, np.random.default_rng(2))
    symbols, _ = to_windows([b"abc", b"xbc", b"abx"])
    probabilities = predict_probabilities(network, symbols)
    assert len({probabilities[1, 0, window] for window in range(3)}) == 3
    assert np.allclose(probabilities[:3], predict_probabilities(network, symbols[:3]))


def test_identifies_language_of_held_out_sample_documents(spark, small):
    true_labels = dict(read_sample_rows(small, "documents", "doc_id", "lang"))
    rows = document_languages(spark, small).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, cluster, tmp_path
):
    rows = make_labelled_rows(2, 10)
    altered_rows = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else lang)
        for doc_id, text, lang in reversed(rows)
    ]
    baseline = collect_sorted_rows(
        document_languages(spark, add_documents(tmp_path / "honest", rows))
    )
    assert (
        collect_sorted_rows(
            document_languages(
                cluster, add_documents(tmp_path / "spoilt", altered_rows)
            )
        )
        == baseline
    )


def test_scores_full_text_and_labels_every_position(spark, model):
    rng = random.Random(3)
    prefix = random_text(rng, 10_000, LETTERS["early"])
    suffix = random_text(rng, 30_000, LETTERS["late"])
    (row,) = label_language_spans(
        identify_languages(documents(spark, [(1, prefix + suffix)]), model), model
    ).collect()
    assert (row.lang_pred, row.score) == ("late", pytest.approx(0.75, abs=0.02))
    labels = [span.lang for span in row.lang_spans for _ in range(span.start, span.end)]
    assert (
        np.mean(np.array(labels) == ["early"] * len(prefix) + ["late"] * len(suffix))
        > 0.99
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(cluster, model):
    texts = [
        None,
        "",
        " \n",
        "12 ½ Ⅷ _!🙂",
        "a",
        "a",
        "αβγ",
        "abcdef" * 50 + "αβγ" * 50 + "rstuvw" * 50,
    ]
    docs = documents(cluster, [(None, text) for text in texts])
    scored_df = identify_languages(with_clashing_columns(docs, "score"), model)
    predictions = {
        text: pred
        for text, *pred in collect_sorted_rows(scored_df, "text", "lang_pred", "score")
    }
    assert [predictions[text] for text in texts[:4]] == [["und", 0]] * 4
    assert [predictions[text][0] for text in texts[4:7]] == ["early", "early", "greek"]
    assert_columns_preserved(scored_df, ["lang_pred", "score"])
    filtered_df = filter_by_language_score(with_clashing_columns(docs, "score"), model)
    assert collect_sorted_rows(filtered_df, "text", "score") == [
        ("a", "score"),
        ("a", "score"),
        ("αβγ", "score"),
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).count() == 0
