"""Incremental token counts that are updated after edits without re-encoding the whole text.

A text is split into *leaves*, short runs of whole pre-tokens, and two segment trees sum their character and token
counts. An edit uses the character tree to find the affected leaves and re-encodes only those, with one character of
context on each side. The new counts are then propagated to the root. The trees are ordinary columns, so they can be
stored with the text and reused across edits. No shuffle is needed.
"""

import base64
import os
import re
from collections.abc import Sequence
from functools import cached_property, partial
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tiktoken import Encoding

from tillhouse.llm.columns import with_row_udf

# Pre-tokenisation pattern for byte-level BPE vocabularies of the GPT-2 family.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A leaf ends where whitespace follows non-whitespace, or punctuation follows a letter or digit. These positions are
# always pre-token boundaries, regardless of the surrounding text.
_LEAF = re.compile(
    r"(?s).{1,256}+.*?(?:(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:!?/、。，；：！？])|\Z)"
)
# tiktoken's own splitting overflows the stack on a million consecutive whitespace characters.
_MAX_SPLIT_LENGTH = 100_000

_COUNTS_SCHEMA = "n_tokens bigint, char_tree array<int>, token_tree array<int>"
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

Edit = tuple[int, int, str]


class TokenCounter:
    """Counts tokens using a byte-level BPE vocabulary from a tiktoken rank file. Special tokens count as plain text.

    The file is read on the driver and serialised with the tasks. It defaults to `byte_bpe_50k.tiktoken` in the
    directory given by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str | None = None):
        self._file = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
        ).read_bytes()

    def __getstate__(self) -> dict:
        return {"_file": self._file}

    def _encoding(self, pattern: str) -> Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._file.splitlines())
        }
        return Encoding(
            "counting", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> Encoding:
        return self._encoding(_PRE_TOKEN)

    @cached_property
    def _unsplit(self) -> Encoding:
        return self._encoding("(?s).+")

    def count(self, text: str) -> int:
        if len(text) <= _MAX_SPLIT_LENGTH:
            return len(self._splitting.encode_ordinary(text))
        return sum(
            len(self._unsplit.encode_ordinary(match[0]))
            for match in regex.finditer(_PRE_TOKEN, text)
        )


class SumTree:
    """A list-backed segment tree. Node 1 is the root, the children of n are 2n and 2n + 1, and the leaves come last."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: Sequence[int]) -> "SumTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [*[0] * width, *leaves, *[0] * (width - len(leaves))]
        for node in reversed(range(1, width)):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @property
    def total(self) -> int:
        return self.nodes[1]

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index of the leaf containing `offset` (or the nearest) and the prefix sums before and after it."""
        offset = max(0, min(offset, self.total - 1))
        node = 1
        prefix_sum = 0
        width = len(self.nodes) // 2
        while node < width:
            node *= 2
            if prefix_sum + self.nodes[node] <= offset:
                node, prefix_sum = node + 1, prefix_sum + self.nodes[node]
        return node - width, prefix_sum, prefix_sum + self.nodes[node]

    def replace(self, start: int, end: int, leaves: Sequence[int]) -> None:
        """Replace the leaves in [`start`, `end`) with `leaves`, rebuilding the tree only if they do not fit the range."""
        width = len(self.nodes) // 2
        padding = end - start - len(leaves)
        if padding < 0:
            spliced = (
                *self.nodes[width : width + start],
                *leaves,
                *self.nodes[width + end :],
            )
            self.nodes = self.over([leaf for leaf in spliced if leaf]).nodes
            return
        for node, value in enumerate([*leaves, *[0] * padding], width + start):
            delta = value - self.nodes[node]
            while node:
                self.nodes[node] += delta
                node //= 2


def _build_token_index(
    counter: TokenCounter, text: str | None
) -> tuple[int, list[int], list[int]]:
    leaves = _LEAF.findall(text or "")
    char_sums, token_sums = (
        SumTree.over(list(map(count_fn, leaves))) for count_fn in (len, counter.count)
    )
    return token_sums.total, char_sums.nodes, token_sums.nodes


def _clip_edits(edits: list[dict | None] | None, length: int) -> list[Edit]:
    """Sort edits by position and clip each to the text bounds and the end of the previous edit."""
    valid_edits = (
        edit
        for edit in edits or ()
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    clipped, cursor = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], cursor), length)
        cursor = min(max(edit["end"], start), length)
        clipped.append((start, cursor, edit["replacement"] or ""))
    return clipped


def _find_edited_regions(
    edits: list[Edit], char_sums: SumTree
) -> list[tuple[int, int, list[Edit]]]:
    """Return the start, end and edits of each run of leaves affected by `edits`.

    A region includes the characters adjacent to its edits, so the characters on either side of its boundaries
    do not change.
    """
    regions: list[tuple[int, int, list[Edit]]] = []
    for edit in edits:
        (_, start, _), (_, _, end), region_edits = (
            char_sums.locate(edit[0] - 1),
            char_sums.locate(edit[1]),
            [],
        )
        if regions and start < max(regions[-1][1], 1):
            start, _, region_edits = regions.pop()
        region_edits.append(edit)
        regions.append((start, end, region_edits))
    return regions


def _edit_and_recount(
    counter: TokenCounter,
    text: str | None,
    char_tree: list,
    token_tree: list,
    edits: list | None,
) -> tuple:
    source = text or ""
    if not char_tree or not token_tree or char_tree[1] != len(source):
        _, char_tree, token_tree = _build_token_index(counter, source)
    char_sums = SumTree(char_tree)
    token_sums = SumTree(token_tree)

    # Process regions in reverse so that edits do not shift the offsets of the remaining regions.
    tail = []
    unedited_end = len(source)
    n_reencoded = 0
    for region_start, region_end, region_edits in reversed(
        _find_edited_regions(_clip_edits(edits, len(source)), char_sums)
    ):
        parts, cursor = [], region_start
        for start, end, replacement in region_edits:
            parts += source[cursor:start], replacement
            cursor = end
        region = "".join(parts) + source[cursor:region_end]
        leaves = _LEAF.findall(region)
        (first_leaf, _, _), (last_leaf, _, _) = char_sums.locate(
            region_start
        ), char_sums.locate(region_end - 1)
        char_sums.replace(first_leaf, last_leaf + 1, [len(leaf) for leaf in leaves])
        token_sums.replace(
            first_leaf, last_leaf + 1, [counter.count(leaf) for leaf in leaves]
        )
        tail += source[region_end:unedited_end], region
        unedited_end = region_start
        n_reencoded = n_reencoded + len(region)
    edited_text = source[:unedited_end] + "".join(reversed(tail)) if tail else text
    return edited_text, token_sums.total, char_sums.nodes, token_sums.nodes, n_reencoded


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Count the tokens in `text`, adding or replacing `n_tokens` and the tree columns that `apply_edits` needs.

    Null or empty text has zero tokens. Each row is counted independently and without truncation.
    """
    return with_row_udf(
        docs, ["text"], _COUNTS_SCHEMA, partial(_build_token_index, counter)
    )


def apply_edits(indexed_docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Apply `edits` to rows from `count_tokens`, updating `text`, `n_tokens` and the trees.

    An edit replaces code points [`start`, `end`) of the original text with its `replacement`. Edits are stably
    sorted by position and clipped to the text bounds and to each other. An edit with a null position is ignored,
    and a null replacement is a deletion. Null text is treated as empty, and stays null if there are no edits.
    Trees that are null or do not match the text length are rebuilt. `n_reencoded` is the number of characters
    re-encoded because of the edits.
    """
    output_schema = f"text string, {_COUNTS_SCHEMA}, n_reencoded bigint"
    return with_row_udf(
        indexed_docs,
        ["text", "char_tree", "token_tree", "edits"],
        output_schema,
        partial(_edit_and_recount, counter),
    )
