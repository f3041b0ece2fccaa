"""Jobs that run each corpus operator on the `documents`, `conversations` and `embeddings` tables in a directory.

The jobs report counts and digests, which are cheap to store and to compare between runs. The operators themselves
return the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from tillhouse.llm.chat import format_chats
from tillhouse.llm.columns import with_row_udf
from tillhouse.llm.exact_dedup import DedupStream
from tillhouse.llm.identifiers import KINDS, find_identifiers, build_placeholders
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.mixing import mix_sources, weights_in_turn
from tillhouse.llm.near_dedup import mark_near_duplicates
from tillhouse.llm.pieces import PieceModel, encode_pieces
from tillhouse.llm.repeats import remove_repeated_passages
from tillhouse.llm.sanitising import sanitise
from tillhouse.llm.search import quantise_embedding, top_inner_products
from tillhouse.llm.token_counts import (
    EDITS_TYPE,
    TokenCounter,
    apply_edits,
    count_tokens,
)
from tillhouse.sources.inputs import table_path
from tillhouse.sources.workspace import ScratchSpace


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", *more
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2 and 1 in name order.

    The budget is 1.5 times the corpus word count, and each source is capped at two epochs.
    """
    mix = mix_sources(
        _read_documents(spark, data_dir, "source"),
        weights_in_turn([5, 2, 1]),
        budget=1.5,
        max_epochs=2,
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and report the bytes and spans removed per document."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` third of the documents."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out").select("text", "lang"))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report its role repairs and assistant spans."""
    chats = format_chats(spark.read.parquet(table_path(data_dir, "conversations")))
    return chats.withColumn(
        "assistant_spans", _format_spans(col("assistant_spans"), "start", "end")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind and list all spans to redact, including words that reveal them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha2(_format_spans(filter_spans(*KINDS), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth id, quantising embeddings in steps of 1/1024."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantise_embedding(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def exact_duplicates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document with the same text. Pass `state_dir` to let later runs resume."""
    state_dir = state_dir or ScratchSpace(spark).keep_until_exit().path()
    dedup_results = DedupStream(
        spark, table_path(data_dir, "documents"), state_dir
    ).update()
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using three-word shingles and a Jaccard threshold of 0.85."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def masked_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after masking PII, such as e-mail addresses, with placeholders."""
    counter = TokenCounter(ranks_path)
    with_counts = count_tokens(_read_documents(spark, data_dir), counter).withColumn(
        "before", col("n_tokens")
    )
    with_edits = with_row_udf(
        with_counts,
        ["text"],
        f"edits {EDITS_TYPE}",
        lambda text: (build_placeholders(find_identifiers(text)),),
    )
    return apply_edits(with_edits, counter).selectExpr(
        "doc_id",
        "before AS n_tokens",
        "size(edits) AS n_edits",
        "n_tokens AS n_tokens_masked",
        "n_reencoded",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its ids and decoded text."""
    return encode_pieces(
        _read_documents(spark, data_dir), PieceModel(model_path), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining the fields of each span with colons."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
