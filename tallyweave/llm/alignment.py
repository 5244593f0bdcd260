"""Bit-parallel alignment of batches of word sequence pairs, using one bit per word of the shorter sequence."""

import numpy as np

from tallyweave.llm.passages import NO_WORD

_WINDOW_STRIDE = 4


def build_match_masks(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Build a 32-bit mask of matching pattern words for each region position (rows) and pair (columns)."""
    is_match = regions[:, :, None] == patterns[:, None, :]
    masks = (
        np.packbits(is_match.reshape(-1), bitorder="little")
        .view("<u4")
        .reshape(regions.shape)
    )
    return np.ascontiguousarray((masks * (regions != NO_WORD)).T)


def compute_lcs_lengths(masks: np.ndarray) -> np.ndarray:
    """Compute each pair's longest common subsequence (LCS) length using the bit-vector recurrence of Hyyrö 2004."""
    unmatched = np.full(masks.shape[1], 0xFFFFFFFF, np.uint32)
    for mask in masks:
        new_matches = unmatched & mask
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
    return np.bitwise_count(~unmatched).astype(np.int64)


def select_best_windows(masks: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Find each pair's window of the given width with the longest LCS, and return the masks zeroed outside it."""
    offsets = (
        np.arange(len(masks))[:, None, None]
        - np.arange(0, len(masks), _WINDOW_STRIDE)[:, None]
    )
    windows = masks[:, None, :] * (
        (offsets >= 0) & (offsets < widths + _WINDOW_STRIDE - 1)
    )
    best_idx = (
        compute_lcs_lengths(windows.reshape(len(masks), -1))
        .reshape(windows.shape[1:])
        .argmax(0)
    )
    return np.ascontiguousarray(windows[:, best_idx, np.arange(len(best_idx))])


def has_exact_match(masks: np.ndarray, pattern_lengths: np.ndarray) -> np.ndarray:
    """Return whether each pattern occurs verbatim in its region. Empty patterns never match."""
    active_prefixes, seen_prefixes = np.zeros((2, masks.shape[1]), np.uint32)
    for mask in masks:
        active_prefixes = ((active_prefixes << 1) | 1) & mask
        seen_prefixes |= active_prefixes
    return (np.bitwise_count(seen_prefixes) == pattern_lengths) & (pattern_lengths > 0)


def has_common_ngram(masks: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return whether each pattern shares an n-gram of `ngram_size` words with its region."""
    for _ in range(ngram_size - 1):
        masks = (masks[:-1] << 1) & masks[1:]
    return masks.any(0)


def flag_matched_words(masks: np.ndarray) -> np.ndarray:
    """Flag the pattern words that occur in the region, for each pair."""
    return np.unpackbits(
        np.bitwise_or.reduce(masks).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
