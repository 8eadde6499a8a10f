"""Feature hashing for text: words, stems, bigrams and skip-grams.

A stem is a fixed-length word prefix, so weights learnt for "idiot" generalise to "idiots" and "idiotic", in any
language that inflects with suffixes. A word's hash is the sum of one term per character and position, so a single
prefix sum over the text yields the hashes of all words and stems.
"""

import re

import numpy as np

from tapstar.llm.characters import SPACE, normalise_code_points

FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS
INTERCEPT = 0
# Distance 1 produces bigrams; distance 2 produces skip-grams with a one-word gap.
PAIR_DISTANCES = (1, 2)
STEM_LENGTHS = (5, 6, 7, 8)
# Hash long texts in chunks that end on word boundaries, to bound memory use.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,250000}[^\W_]*", re.DOTALL)
_CODE_POINT_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def extract_features(text: str) -> np.ndarray:
    """Return the distinct feature indices of the full text in ascending order, starting with ``INTERCEPT``."""
    word_hashes, stem_hashes = zip(
        *map(_hash_words_and_stems, _TEXT_CHUNK_PATTERN.findall(text) or [""]),
        strict=True,
    )
    word_hashes = np.concatenate(word_hashes)
    pair_hashes = [
        word_hashes[:-distance] * (2 * distance + 1) + word_hashes[distance:]
        for distance in PAIR_DISTANCES
    ]
    hashes = np.concatenate(
        [np.zeros(1, np.uint64), word_hashes, *stem_hashes, *pair_hashes]
    )
    hashes *= _GOLDEN_RATIO
    hashes >>= 64 - FEATURE_BITS
    features = np.sort(hashes.astype(np.int32))
    return features[np.append(True, features[1:] != features[:-1])]


def _hash_words_and_stems(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words (alphanumeric runs) in text order, and the hashes of their stems."""
    chars = normalise_code_points(f" {text} ")
    in_word = chars != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    ends = np.cumsum(lengths)
    starts = ends - lengths

    word_chars = chars[in_word]
    positions = np.arange(len(word_chars)) - np.repeat(starts, lengths)
    terms = (positions << _CODE_POINT_BITS | word_chars).view(np.uint64) * _GOLDEN_RATIO
    terms ^= terms >> 32
    terms *= _GOLDEN_RATIO
    prefix_sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms ^ terms >> 32, out=prefix_sums[1:])

    stem_ends = starts + np.array(STEM_LENGTHS)[:, None]
    stem_hashes = (prefix_sums.take(stem_ends, mode="clip") - prefix_sums[starts])[
        stem_ends <= ends
    ]
    # Add one so that a stem does not collide with an identical whole word.
    return prefix_sums[ends] - prefix_sums[starts], stem_hashes + 1
