"""MinHash signatures of word shingles (Broder, 1997), split into LSH bands."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np

from tillwright.llm.words import ngram_hashes, mix_hashes

_SHINGLES_PER_BATCH = 512


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes. Short or empty text is padded to one shingle."""
    words = text.split()
    words += [b""] * (words_per_shingle - len(words))
    hashes = np.sort(ngram_hashes(words, words_per_shingle))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters.

    Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``.
    """

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` with ``recall`` at ``threshold``."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        best = None
        for rows in range(1, max_hashes + 1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        if best is None:
            raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class MinHashSketcher:
    """Computes the size, digest and LSH band hashes of a text's shingle set."""

    RETURN_TYPE = "size int, digest binary, bands array<bigint>"

    def __init__(self, banding: Banding, words_per_shingle: int, seed: int = 0):
        self._banding = banding
        self._words_per_shingle = words_per_shingle
        rng = np.random.default_rng(seed)
        num_hashes = banding.bands * banding.rows
        # Multiplying by an odd number permutes the 32-bit values.
        self._permutations = rng.integers(
            2**32, size=num_hashes, dtype=np.uint32
        ) | np.uint32(1)
        self._salts = rng.integers(2**64, size=num_hashes, dtype=np.uint64)

    def __call__(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = shingle_set(text, self._words_per_shingle)
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        signature = hashes32[0] * self._permutations
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = (
                hashes32[start : start + _SHINGLES_PER_BATCH] * self._permutations
            )
            np.minimum(signature, permuted.min(0), out=signature)
        band_hashes = (
            mix_hashes(signature + self._salts).reshape(self._banding.bands, -1).sum(1)
        )
        return (
            len(shingles),
            hashlib.sha256(shingles).digest()[:16],
            band_hashes.view(np.int64),
        )
