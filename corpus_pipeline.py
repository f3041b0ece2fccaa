"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the output of the previous one. Its result is written as Parquet and read back, so losing an
executor only recomputes part of the current stage.

Every stage except the last preserves its input columns, including any extra ones. The first stage drops texts that are
null or contain no letters, and the second deduplicates rows. Nulls in other columns are passed through: null ids rank
last, and a null source is mixed like any other. Ties are broken by the smaller id, texts of any length are processed
in full, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language import fit_language_model, filter_by_language_score
from tillhouse.llm.mixing import build_mixed_corpus, weights_in_turn
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.pieces import PieceModel, encode_pieces
from tillhouse.sources.inputs import table_path
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labelled documents."""
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, trim or drop documents to match source weights that cycle through 5, 2 and 1, capped at two epochs."""
    mixed = build_mixed_corpus(
        docs, weights_in_turn([5, 2, 1]), budget=1.5, max_epochs=2
    )
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether decoding them reproduces the text exactly."""
    encoded = encode_pieces(
        docs.select("doc_id", "lang", "source", "text"), PieceModel(), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = nvl(text, '') AS is_lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))
