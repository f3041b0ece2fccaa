"""SentencePiece encoding with byte offsets into the original text for every piece.

Text is normalised here using the model's precompiled character map, tracking the source offsets of each byte.
The sentencepiece library then applies the BPE merges, and the piece lengths map each piece back to its source span.
The ids match those from encoding the whole text with the library. No shuffle is required.
"""

import os
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.columns import with_batch_udf, with_row_udf
from tillhouse.llm.normalizer import SPACE_MARK, Normalizer

# Protobuf field numbers and enum values in the model file, one line per message: model, trainer, normaliser, piece.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _BPE = 3, 24, 35, 2
_COMPILED_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 2, 3, 4
_SPELLING, _PIECE_TYPE, _USER_DEFINED, _BYTE = 1, 3, 4, 6
# Appending this to a serialised model disables its character map, dummy prefix and removal of extra spaces.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Pieces never cross a word boundary, so text can be encoded in chunks of a few words, which is faster.
_WORD_CHUNK_PATTERN = re.compile(rb"(?s).{1,128}+ *+[^ ]*")


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field].append(message[offset : offset + size])
            offset += size
    return fields


def _parse_settings(*messages: bytes) -> dict[int, int | bytes]:
    """Merge protobuf messages and return the last value of each field."""
    return {field: values[-1] for field, values in _fields(b"".join(messages)).items()}


class PieceModel:
    """A SentencePiece BPE model with byte fallback whose pieces don't cross word boundaries.

    The model file is read on the driver and serialised with the tasks. `path` defaults to `piece_bpe_32k.model` in the
    directory given by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str | None = None):
        self._file = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
        ).read_bytes()
        model = _fields(self._file)
        trainer_spec = _parse_settings(*model[_TRAINER])
        norm_spec = _parse_settings(*model[_NORMALIZER])
        pieces = [_parse_settings(piece) for piece in model[_PIECES]]
        piece_types = np.array([piece.get(_PIECE_TYPE, 1) for piece in pieces])
        vocab = [
            piece[_SPELLING].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        if (
            trainer_spec.get(_MODEL_TYPE) != _BPE
            or not trainer_spec.get(_BYTE_FALLBACK)
            or _USER_DEFINED in piece_types
        ):
            raise ValueError(
                "the model must be a BPE model with byte fallback and without user-defined symbols"
            )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or any(
            b" " in token.lstrip(b" ") for token in vocab
        ):
            raise ValueError("the model's pieces may have spaces only at their start")

        self._sizes = np.where(piece_types == _BYTE, 1, [len(token) for token in vocab])
        self._normalizer = Normalizer(
            norm_spec.get(_COMPILED_MAP, b""),
            norm_spec.get(_ADD_DUMMY_PREFIX, 1) == 1,
            norm_spec.get(_REMOVE_EXTRA_SPACES, 1) == 1,
        )

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_file", "_sizes", "_normalizer")}

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file + _NO_NORMALIZATION)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids and their start and end offsets in the UTF-8 bytes of `text`."""
        aligned = self._normalizer.normalize((text or "").encode())
        encoded_chunks = map(
            self._merger.encode, _WORD_CHUNK_PATTERN.findall(aligned.text.tobytes())
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        sizes = self._sizes[ids]
        ends = sizes.cumsum()
        return ids, aligned.starts[ends - sizes], aligned.ends[ends - 1]

    def decode(self, ids: Sequence[int] | None) -> str:
        return self._decoder.decode(ids) if ids else ""


def encode_pieces(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Tokenise `text`, adding the piece `ids` (without BOS or EOS) and their byte offsets `starts` and `ends`.

    A piece that covers only part of a character or replacement gets its full span. `with_decoded` also adds
    `decoded`, the text decoded from the ids. New columns replace any with the same name. Null or empty text
    produces no pieces. Each row is encoded independently and without truncation.
    """
    output_schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * with_decoded
    )

    def encode(text: str | None) -> tuple:
        ids, starts, ends = model.encode(text)
        return (
            (ids, starts, ends, model.decode(ids.tolist()))
            if with_decoded
            else (ids, starts, ends)
        )

    def encode_batch(texts: list[str | None]) -> list[tuple]:
        # Source mixing puts copies of a document in adjacent rows, so encode each distinct text once per batch.
        encoded = {text: encode(text) for text in set(texts)}
        return list(zip(*map(encoded.get, texts)))

    return with_batch_udf(docs, ["text"], output_schema, encode_batch)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null elements are skipped, and a null array decodes to an empty string."""

    def decode(ids: list[int | None] | None) -> tuple[str]:
        return (
            model.decode([piece_id for piece_id in ids or () if piece_id is not None]),
        )

    return with_row_udf(df, ["ids"], "decoded string", decode)
