"""Test the corpus pipeline stages on synthetic cases, and the corpus jobs under executor loss."""

import random
import runpy
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.compare import collect_sorted_rows
from tests.failures import losing_executors
from tests.llm.corpora import (
    add_documents,
    documents,
    random_text,
    replace_random_words,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.pieces import PieceModel
from tillhouse.sources.workspace import write_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"early": "abcdefghi", "late": "rstuvwxyz"}
    clean_rows = [
        (doc_id, random_text(rng, 150, alphabets[lang]), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate([*alphabets] * 15)
    ]
    clean_rows += [
        (30, random_text(rng, 20_000, alphabets["late"]), None, None),
        (None, "abc def", None, "s0"),
    ]
    rejected_rows = [(40, None), (41, ""), (42, "12 34 !?", "early")]
    duplicates = [clean_rows[1], (50, clean_rows[0][1].replace(" ", "\n"))]
    near_duplicates = [
        (60, replace_random_words(rng, clean_rows[2][1], 1)),
        (61, clean_rows[2][1] + " abc"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, clean_rows + rejected_rows + duplicates + near_duplicates),
        "score",
        "kept",
        "size",
    )

    results = [docs_df]
    for name, stage in STAGES:
        results.append(write_table(stage(spark, results[-1], ""), str(tmp_path / name)))
    _, language_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        results
    )

    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    for result_df, rows in (
        (language_filtered_df, duplicates + near_duplicates),
        (exact_deduped_df, near_duplicates),
        (near_deduped_df, []),
    ):
        assert Counter(collect_sorted_rows(result_df, "doc_id", "text")) == Counter(
            row[:2] for row in clean_rows + rows
        )
    mixed_rows = collect_sorted_rows(mixed_df, "doc_id", "text", "n_chars")
    original_texts = dict(row[:2] for row in clean_rows)
    assert all(
        text in original_texts[doc_id] and n_chars == len(text)
        for doc_id, text, n_chars in mixed_rows
    )
    word_count = sum(len(text.split()) for text in original_texts.values())
    assert sum(len(text.split()) for _, text, _ in mixed_rows) == pytest.approx(
        1.5 * word_count, rel=0.01
    )
    decode = PieceModel().decode
    assert Counter(
        (row.doc_id, decode(row.ids)) for row in encoded_df.collect()
    ) == Counter(row[:2] for row in mixed_rows)


def test_encode_stage_flags_lossy_round_trips(spark):
    _, encode = STAGES[-1]
    encoded_df = encode(
        spark, documents(spark, enumerate([None, " two  words\n", "a▁b"])), ""
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "is_lossless") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, add_documents(tmp_path, [])).count() == 0


def test_cli_runs_corpus_job(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "run", "nearest_vectors", small, "--save", str(tmp_path / "found")],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("tillhouse.llm", run_name="__main__")
    assert spark.read.parquet(str(tmp_path / "found")).count() > 0


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.repeated_passages, queries.near_duplicates]
)
def test_result_is_unchanged_after_shuffle_output_loss(cluster, samples, job):
    data_dir = str(samples / "sf0.001")
    expected = collect_sorted_rows(job(cluster, data_dir))
    with losing_executors(cluster):
        assert collect_sorted_rows(job(cluster, data_dir)) == expected
