"""SentencePiece text normalisation that tracks the source byte offsets of every output byte."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# SentencePiece represents a space with this character, so it can't distinguish the two.
SPACE_MARK = "▁"
_SPACE = ord(" ")


class Aligned(NamedTuple):
    """Normalised bytes with source offsets: `text[i]` maps to the source bytes `starts[i]:ends[i]`."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "Aligned":
        return Aligned(
            self.text[selection], self.starts[selection], self.ends[selection]
        )


class CharacterMap:
    """A precompiled character map, stored as the trie size, a double-array trie and null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._is_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_prefixes(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if none) and replacement offset of the longest matching rule at each of `starts`."""
        lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts) if len(self._labels) else 0)
        nodes, depth = np.zeros_like(active), 0
        while len(active):
            positions = starts[active] + depth
            next_bytes = source.take(positions, mode="clip")
            nodes = self._children[nodes] ^ next_bytes
            has_transition = (self._labels[nodes] == next_bytes) & (
                positions < len(source)
            )
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            matches = self._is_rule[nodes]
            lengths[active[matches]] = depth
            replacement_offsets[active[matches]] = self._values[
                self._children[nodes[matches]]
            ]
        return lengths, replacement_offsets

    def apply(self, source: np.ndarray) -> Aligned:
        """Apply the longest matching rule at each position from left to right, copying unmatched characters."""
        starts = np.flatnonzero(source & 0xC0 != 0x80).astype(np.int32)
        size = np.int32(len(source))
        lengths, offsets = self._longest_prefixes(source, starts)
        widths = np.diff(starts, append=size)
        if not lengths.any():
            return Aligned(
                source, starts.repeat(widths), (starts + widths).repeat(widths)
            )

        # A multi-character match takes precedence over any match that starts inside it.
        is_boundary = np.ones(len(starts), bool)
        for index in np.flatnonzero(lengths > widths):
            if is_boundary[index]:
                is_boundary[
                    index + 1 : starts.searchsorted(starts[index] + lengths[index])
                ] = False
        starts = starts[is_boundary]
        offsets = offsets[is_boundary]
        is_replaced = lengths[is_boundary] > 0
        ends = np.append(starts[1:], size)

        terminators = self._terminators[self._terminators.searchsorted(offsets)]
        sizes = np.where(is_replaced, terminators - offsets, ends - starts)
        read_starts = np.where(is_replaced, offsets, starts)
        positions = np.arange(sizes.sum()) + (
            read_starts - sizes.cumsum() + sizes
        ).repeat(sizes)
        replaced, copied = (
            buffer.take(positions, mode="clip")
            for buffer in (self._replacements, source)
        )
        return Aligned(
            np.where(is_replaced.repeat(sizes), replaced, copied),
            starts.repeat(sizes),
            ends.repeat(sizes),
        )


def _remove_extra_spaces(aligned: Aligned) -> Aligned:
    """Strip leading spaces from any character or replacement that follows a space or starts the text."""
    is_space = aligned.text == _SPACE
    last_non_space = np.maximum.accumulate(
        np.where(is_space, -2, np.arange(len(is_space)))
    )
    return aligned.only(
        ~is_space | (last_non_space >= aligned.starts.searchsorted(aligned.starts) - 1)
    )


def _replace_space_marks(aligned: Aligned) -> Aligned:
    text, mark = aligned.text, SPACE_MARK.encode()
    if mark not in text.tobytes():
        return aligned
    positions = np.flatnonzero(
        (text[:-2] == mark[0]) & (text[1:-1] == mark[1]) & (text[2:] == mark[2])
    )
    text, keep_mask = text.copy(), np.ones(len(text), bool)
    text[positions] = _SPACE
    keep_mask[positions + 1] = keep_mask[positions + 2] = False
    return aligned._replace(text=text).only(keep_mask)


@dataclass(frozen=True)
class Normalizer:
    compiled_map: bytes
    adds_space: bool
    removes_extra_spaces: bool

    @cached_property
    def _map(self) -> CharacterMap:
        return CharacterMap(self.compiled_map)

    def normalize(self, source: bytes) -> Aligned:
        """Normalise `source` for tokenisation, using plain spaces. The dummy prefix space has an empty source span."""
        aligned = self._map.apply(np.frombuffer(source, np.uint8))
        if self.removes_extra_spaces:
            aligned = _remove_extra_spaces(aligned)
        aligned = _replace_space_marks(aligned)
        if self.adds_space and source:
            first_offset = (
                aligned.starts[:1] if len(aligned.text) else np.zeros(1, np.int32)
            )
            prefix = np.array([_SPACE], np.uint8), first_offset, first_offset
            aligned = Aligned(*map(np.concatenate, zip(prefix, aligned)))
        if self.removes_extra_spaces:
            aligned = aligned.only(slice(len(aligned.text.tobytes().rstrip(b" "))))
        return aligned
