"""Language identification with a byte-level recurrent network.

The model is trained on a bounded sample of labelled documents and is a few hundred kilobytes in size. Inference needs
no shuffle. Each text is scored in full, and document probabilities are the mean of the per-byte probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from tillhouse.llm.columns import PositionalFrame, with_batch_udf, with_row_udf
from tillhouse.llm.gru import Network, predict_probabilities, to_windows, train
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import checkpoint_to_parquet

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARS = 1024
# Inference batch size: large enough to amortise NumPy overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    network: Network | None

    def _readable(self, text: str | None) -> bytes:
        """Encode `text` as UTF-8 for scoring, or return empty bytes if its language cannot be determined."""
        return (
            text.encode()
            if self.languages and text and regex.search(_LETTER, text)
            else b""
        )

    def _probabilities(self, tokens: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, tokens.shape[1], _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            yield batch, predict_probabilities(self.network, tokens[:, batch])

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Return the most likely language of each text and its probability."""
        tokens, text_indices = to_windows([self._readable(text) for text in texts])
        totals = np.zeros((len(texts), len(self.languages)))
        for batch, probs in self._probabilities(tokens):
            np.add.at(totals, text_indices[batch], probs.sum(axis=0).T)
        languages = [
            self.languages[total.argmax()] if total.any() else UNDETERMINED
            for total in totals
        ]
        return languages, [
            round(total.max() / total.sum(), 4) if total.any() else 0.0
            for total in totals
        ]

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """Return (start, end, language) for each run of bytes with the same predicted language."""
        data = self._readable(text)
        if not data:
            return []
        batches = self._probabilities(to_windows([data])[0])
        labels = np.concatenate(
            [probs.argmax(axis=1).T.ravel() for _, probs in batches]
        )[: len(data)]
        starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
        return [
            (start, end, self.languages[labels[start]])
            for start, end in zip(starts, [*starts[1:], len(data)])
        ]


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    units: int = 16,
    updates: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` columns of `labelled`, ignoring rows with a null language or no letters.

    The sample takes one excerpt per distinct text, up to `rows_per_language` per language and `max_rows` in total, so
    rare languages are represented. It depends only on the texts and the seed, not on partitioning or row order.
    Increase `units` and `updates` when training on many languages.
    """
    labelled = labelled.select("lang", make_valid_utf8("text").alias("text"))
    sample_hash = xxhash64(lit(seed), "text")
    start = (
        pmod(F.hash(sample_hash), greatest(length("text") - _EXCERPT_CHARS + 1, lit(1)))
        + 1
    )
    excerpts = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        "lang",
        sample_hash.alias("draw"),
        substring("text", start, _EXCERPT_CHARS).alias("excerpt"),
    )
    # Downsample each language to about twice its quota before ranking, so common languages don't cause skew.
    counts = checkpoint_to_parquet(
        excerpts.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    with_counts = join_aggregate(excerpts, counts, ["lang"], nulls_match=True)
    sampled = with_counts.filter(
        pmod("draw", "texts") < 2 * rows_per_language
    ).distinct()
    ranked = sampled.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    examples: dict[str, list[bytes]] = {}
    for row in (
        ranked.filter(col("rank") <= rows_per_language)
        .orderBy("rank", "lang")
        .take(max_rows)
    ):
        examples.setdefault(row["lang"], []).append(row["excerpt"].encode())
    return LanguageModel(
        list(examples),
        train(list(examples.values()), units, updates, seed) if examples else None,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, the most likely language of `text`, and `score`, its probability.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model had no training data. Ties
    go to the language that sorts first. Rows are scored independently, so duplicate rows get the same result.
    """
    return with_batch_udf(
        docs, ["text"], "lang_pred string, score double", model.predict
    )


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_spans`, the UTF-8 byte ranges of `text` by language. It is empty if the language is undetermined."""
    schema = "lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
    return with_row_udf(docs, ["text"], schema, lambda text: (model.spans(text),))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows of `docs` classified as one of the model's languages with a probability of at least `min_score`.

    The default threshold keeps texts that are split evenly between two languages.
    """
    frame = PositionalFrame(docs, "text")
    scored = identify_languages(frame.rows, model)
    return frame.restore(
        scored.filter((col("lang_pred") != UNDETERMINED) & (col("score") >= min_score))
    )
