"""Memoize per-word computations within each Python worker."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 * 1024 * 1024


class WordCache:
    """Caches one value per word. When full, it evicts the newest entries, since common words tend to be seen first.

    ``compute_fn`` takes distinct words and returns their values as any number of arrays of ``value_type``.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], Iterable[pa.Array]],
        value_type: pa.DataType,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.cast(pa.string()).dictionary_encode()
        # Look up the cached words in the distinct input words, rather than the reverse, to keep the hash table small.
        matches = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        self._values = pa.concat_arrays([self._values, *self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        result = self._values.take(cache_indices).take(encoded.indices)

        size_bytes = self._words.nbytes + self._values.nbytes
        if size_bytes > self._max_bytes:
            num_retained = len(self._words) * self._max_bytes * 3 // (size_bytes * 4)
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        return result
