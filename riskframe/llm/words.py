"""Word and word-shingle hashing for batches of texts.

Texts are split into words on ASCII whitespace, with A-Z lower-cased. All hashes are 64-bit.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskframe.llm.batches import from_byte_buffer, to_byte_buffer, lengths_to_offsets

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio, an odd constant with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text, in order."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[text_offsets] = True
    is_start = follows_boundary[:-1] & ~is_whitespace
    precedes_boundary = np.append(is_whitespace, True)
    precedes_boundary[text_offsets] = True
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(precedes_boundary[1:] & ~is_whitespace) + 1

    words = from_byte_buffer(
        data[~is_whitespace], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]
    return [
        hashes[start:end]
        for start, end in pairwise(np.searchsorted(starts, text_offsets).tolist())
    ]


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of that sequence's next element."""
    mixed = hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + next_hashes


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words. Shorter input gives one shingle, and empty input gives none."""
    width = min(width, len(words))
    count = len(words) - width + 1
    hashes = words[:count]
    for shift in range(1, width):
        hashes = combine_hashes(hashes, words[shift : shift + count])
    return hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    return [distinct(hash_shingles(words, width)) for words in hash_words(texts)]
