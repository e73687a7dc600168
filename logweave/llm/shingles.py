"""Word shingles of whole texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from logweave.llm.words import Words, mix

#: Words in a shingle.
WIDTH = 5


def shingle_sets(words: Words, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the distinct shingles of text ``i`` are ``hashes[first[i]:first[i + 1]]``, sorted.

    A text with fewer than ``width`` words has one shingle, its whole word sequence; a text without
    words has none.
    """
    h = words.hashes()
    counts, n = words.counts(), words.n_texts
    padded = np.concatenate([h, np.zeros(width - 1, np.uint64)])
    room = np.repeat(words.first[1:], counts) - np.arange(len(h))  # words left in the text
    code = np.zeros(len(h), np.uint64)
    for j in range(width):
        code = mix(code * np.uint64(3) + np.where(room > j, padded[j:j + len(h)], np.uint64(j + 1)))
    keep = (room >= width) | ((room == counts[words.text]) & (room < width))
    code, text = code[keep], words.text[keep]
    order = np.lexsort((code, text)) if n > 1 else np.argsort(code)
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    code, text = code[new], text[new]
    return code, np.searchsorted(text, np.arange(n + 1))


def reseeded(hashes: np.ndarray, first: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets with other hashes, one family for each ``seed``; seed 0 leaves them as they are."""
    if seed:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        hashes = mix(hashes + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        hashes = hashes[np.lexsort((hashes, text))]
    return hashes, first


def one_permutation_signatures(hashes: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` minima per set, from a single hash of each element.

    A hash falls into one bin and the bin keeps its smallest hash.  An empty bin borrows from another
    bin of the same set, picked by a hash of the bin and of the attempt until a filled one is found
    (optimal densification), so that equal bins still occur with the sets' Jaccard similarity.
    Empty sets give rows of the largest value.
    """
    n, void = len(first) - 1, np.uint64(0xFFFFFFFFFFFFFFFF)
    row = np.repeat(np.arange(n), np.diff(first))
    cell = row * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    out = np.full(n * bins, void)
    # Hashes are sorted within a set, hence by bin: the first one of each bin is its smallest.
    start = np.ones(len(cell), bool)
    start[1:] = cell[1:] != cell[:-1]
    out[cell[start]] = hashes[start]
    out = out.reshape(n, bins)
    filled = out != void
    r, c = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(r):
        attempt += 1
        source = (mix(c.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(bins)).astype(np.int64)
        found = filled[r, source]
        out[r[found], c[found]] = out[r[found], source[found]]
        r, c = r[~found], c[~found]
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every band of ``rows`` signature columns."""
    n, bins = signatures.shape
    bands = signatures.reshape(n, bins // rows, rows)
    key = np.broadcast_to(np.arange(bins // rows, dtype=np.uint64), bands.shape[:2])
    for j in range(rows):
        key = mix(key * np.uint64(5) + bands[:, :, j])
    return key
