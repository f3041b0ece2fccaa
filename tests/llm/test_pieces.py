"""Test token IDs and decoded text against the sentencepiece library, and byte offsets against the source text."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    digest,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tillhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tillhouse.llm.queries import piece_digests

TEXT_FRAGMENTS = [*" ▁\t\n\xa0\x00\x01aẹ́¨ﬁ㍿ｶﾞ각ﷺ🙂", "  ", "the"]
TEXTS = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def paths(tmp_path_factory) -> dict[str, str]:
    """Return paths to the published model and to variants that add the library's precompiled NFKC character map."""
    published_path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model_paths = {"published": str(published_path)}
    for name, normalise_whitespace in (("mapped", False), ("mapped and tidied", True)):
        normaliser = SentencePieceNormalizer(
            rule_name="nmt_nfkc",
            add_dummy_prefix=normalise_whitespace,
            escape_whitespaces=True,
            remove_extra_whitespaces=normalise_whitespace,
        )
        model_paths[name] = str(tmp_path_factory.mktemp("models") / name)
        Path(model_paths[name]).write_bytes(
            published_path.read_bytes() + normaliser.serialized_model_proto()
        )
    return model_paths


@pytest.fixture(scope="module", params=["published", "mapped", "mapped and tidied"])
def rivals(request, paths) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(paths[request.param]), SentencePieceProcessor(
        model_file=paths[request.param]
    )


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_ids_match_sentencepiece_and_offsets_are_monotonic_on_character_boundaries(
    rivals, text
):
    model, reference = rivals
    ids, starts, ends = (array.tolist() for array in model.encode(text))
    assert ids == reference.encode(text)
    assert model.decode(ids) == (reference.decode(ids) if ids else "")
    assert starts == sorted(starts) and ends == sorted(ends)
    assert {*starts, *ends} <= {
        len(text[:index].encode()) for index in range(len(text) + 1)
    }


def test_offsets_map_to_source_text_after_normalisation(paths):
    text = "  ﬁne   ｃａｆé 𓀀"
    path = paths["mapped and tidied"]
    ids, starts, ends = PieceModel(path).encode(text)
    pieces = SentencePieceProcessor(model_file=path).id_to_piece(ids.tolist())
    assert [
        (piece, text.encode()[start:end].decode())
        for piece, start, end in zip(pieces, starts, ends)
    ] == [
        ("▁fine", "ﬁne"),
        ("▁café", "   ｃａｆé"),
        ("▁", " "),
        *((f"<0x{byte:X}>", "𓀀") for byte in "𓀀".encode()),
    ]


def test_sample_digests_match_sentencepiece(spark, small, paths):
    reference = SentencePieceProcessor(model_file=paths["published"])
    expected = []
    for doc_id, text in sorted(read_sample_rows(small, "documents", "doc_id", "text")):
        ids = reference.encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                digest(",".join(map(str, ids))),
                digest(reference.decode(ids)),
            )
        )
    assert collect_sorted_rows(piece_digests(spark, small)) == expected


def test_edge_case_and_long_texts_round_trip_with_full_span_coverage(cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(1), 60_000),
        "a" * 100_000,
    ]
    model = PieceModel()
    encoded_df = encode_pieces(
        with_clashing_columns(
            documents(cluster, [(None, text) for text in texts]), "IDS"
        ),
        model,
    )
    rows = decode_pieces(encoded_df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        source = (row.text or "").encode()
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert (
            b"".join(
                source[start:end]
                for start, end in dict.fromkeys(zip(row.starts, row.ends))
            )
            == source
        )
    assert_columns_preserved(encoded_df, ["ids", "starts", "ends"])


def test_handles_null_ids_and_empty_input(spark):
    model = PieceModel()
    ids_df = spark.createDataFrame(
        [(None,), ([None, *model.encode("hi")[0].tolist()],)], "ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(ids_df, model), "decoded") == [
        ("",),
        ("hi",),
    ]
    assert encode_pieces(documents(spark, []), model).count() == 0
