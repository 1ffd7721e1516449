"""Bit-parallel edit distances, for verifying candidates (Myers 1999; banded, Hyyrö 2003)."""

from collections.abc import Hashable, Sequence
from os.path import commonprefix


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    for _ in ("prefix", "suffix"):
        common_len = len(commonprefix([left, right]))
        left = left[common_len:][::-1]
        right = right[common_len:][::-1]

    # Each bit is a diagonal in the band; `target_bit` is the one ending at the last DP cell.
    # vp/vn and hp/hn mark +1/-1 vertical and horizontal deltas; d0 marks zero diagonal deltas.
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    target_bit = 1 << (max_edits + len(left) - len(right))
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    padded_left = [None] * max_edits + list(left)
    for column, right_char in enumerate(right):
        window = padded_left[column : column + width]
        match_mask = sum(
            1 << bit for bit, char in enumerate(window) if char == right_char
        )
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & target_bit
        if distance > max_edits:
            return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def fewest_edits(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of ``text``."""
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    high_bit = 1 << (len(pattern) - 1)
    vp = full_mask = 2 * high_bit - 1
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        min_distance = min(min_distance, distance)
    return min_distance
