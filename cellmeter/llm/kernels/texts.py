"""Vectorised word and line splitting for a batch of texts, without creating a Python object per word or line."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmeter.llm.kernels.hashing import hash_bytes
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    to_binary,
)

NEWLINE = ord("\n")


class Spans(NamedTuple):
    """Half-open ranges ordered by text. ``bounds`` holds the offsets that delimit each text's ranges."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> "Spans":
        """Return the ranges for which ``mask`` is true."""
        return Spans(
            self.starts[mask], self.ends[mask], counts_to_offsets(mask)[self.bounds]
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each range belongs to."""
        return parent_indices(self.bounds)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a mask that is true within the given ranges, which must be sorted and non-overlapping."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


class TextBuffer:
    """A batch of texts in one UTF-8 byte array. A newline is appended to each, so no word or line spans two texts."""

    def __init__(self, column: pa.Array, *, lower_ascii: bool = False):
        column = column.cast(pa.string()).fill_null("")
        column = pc.ascii_lower(column) if lower_ascii else column
        self.data, self.bounds = from_binary(
            pc.binary_join_element_wise(column, "", "\n")
        )

    @cached_property
    def words(self) -> Spans:
        """The byte range of each whitespace-delimited word."""
        starts, ends = mask_to_ranges(~is_whitespace(self.data))
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_bytes(self.data, self.words.starts, self.words.ends)

    @cached_property
    def lines(self) -> Spans:
        """The byte range of each line, including its trailing newline."""
        edges = np.concatenate([[0], np.flatnonzero(self.data == NEWLINE) + 1])
        return Spans(edges[:-1], edges[1:], np.searchsorted(edges, self.bounds))

    @cached_property
    def line_words(self) -> Spans:
        """The range of word indices in each line."""
        edges = np.append(
            np.searchsorted(self.words.starts, self.lines.starts),
            len(self.words.starts),
        )
        return Spans(edges[:-1], edges[1:], self.lines.bounds)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as an Arrow string array."""
        return to_binary(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
            pa.string(),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given sorted, non-overlapping byte ranges removed.

        If a text's terminating newline is removed, the previous newline becomes the terminator, so removing whole
        lines leaves no extra newline.
        """
        keep_mask = ~ranges_to_mask(len(self.data), starts, ends)
        offsets = (
            self.bounds
            - counts_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        )
        non_empty = np.diff(offsets) > 0
        return to_binary(
            np.delete(self.data[keep_mask], offsets[1:][non_empty] - 1),
            offsets - counts_to_offsets(non_empty),
            pa.string(),
        )
