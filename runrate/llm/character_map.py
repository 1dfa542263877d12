"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from dataclasses import dataclass

import numpy as np

SPACE_SYMBOL = "▁"

_SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie and its replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._has_leaf = (units & 0x100) > 0
        self._jumps = units >> 10 << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Replace the longest matching prefix at each step, or copy one character if none matches.

        Returns the output bytes, the source offset of the prefix that produced each byte, and the
        offset of the first deleted prefix (the source length if nothing was deleted).
        """
        starts = np.flatnonzero(source & 0xC0 != 0x80).astype(np.int32)
        offsets = np.repeat(starts, np.diff(starts, append=len(source)))
        if not len(self._labels):
            return source, offsets, len(source)
        # Each source byte maps to a slice of a buffer holding the source and the replacements.
        slice_starts = np.arange(len(source))
        sizes = np.ones(len(source), np.int64)
        cursor, first_deletion = 0, len(source)
        for start, end, value, size in zip(*self._longest_matches(source, starts)):
            if start >= cursor:
                sizes[start:end], cursor = 0, end
                slice_starts[start], sizes[start] = len(source) + value, size
                first_deletion = first_deletion if size else min(first_deletion, start)
        indices = np.repeat(
            slice_starts - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        buffer = np.concatenate([source, self._replacements])
        return buffer[indices], np.repeat(offsets, sizes), first_deletion

    def _longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> list[list[int]]:
        """Find the longest match at each character using a vectorised trie traversal.

        Returns the match starts, match ends, replacement offsets and replacement sizes.
        """
        ends, values = np.zeros((2, len(source)), np.int64)
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(starts):
            byte = source[starts + depth]
            nodes, depth = nodes ^ byte, depth + 1
            has_transition = self._labels[nodes] == byte
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            has_leaf = self._has_leaf[nodes]
            nodes = nodes ^ self._jumps[nodes]
            matched = starts[has_leaf]
            ends[matched], values[matched] = (
                matched + depth,
                self._values[nodes[has_leaf]],
            )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        matched = np.flatnonzero(ends)
        values = values[matched]
        sizes = self._terminators[self._terminators.searchsorted(values)] - values
        return [column.tolist() for column in (matched, ends[matched], values, sizes)]


@dataclass(frozen=True)
class Normaliser:
    """Text normaliser that applies a model's character map and whitespace rules."""

    character_map: CharacterMap
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return normalised text with plain spaces, and source offsets for its bytes and end."""
        data, offsets, first_deletion = self.character_map.rewrite(
            np.frombuffer(text, np.uint8)
        )
        if self.remove_extra_whitespaces:
            non_space = data != _SPACE
            keep_mask = non_space | np.append(False, non_space)[:-1]
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        output, symbol = data.tobytes(), SPACE_SYMBOL.encode()
        offsets = np.append(offsets, np.int32(len(text)))
        if symbol in output:
            ends = np.cumsum(
                [len(part) + len(symbol) for part in output.split(symbol)[:-1]]
            )
            output, offsets = output.replace(symbol, b" "), np.delete(
                offsets, [ends - 2, ends - 1]
            )
        if self.add_dummy_prefix and text:
            output, offsets = b" " + output, np.insert(
                offsets, 0, min(offsets[0], first_deletion)
            )
        if self.remove_extra_whitespaces:
            output = output.rstrip(b" ")
        return output, offsets[: len(output) + 1]
