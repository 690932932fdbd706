"""Size-bounded corpus sampling for planning word-level shuffles.

The sample determines how words are dictionary-encoded for the shuffle and which keys are spread over several shards.
It never affects the counts: words and keys missing from the sample just take a slower path.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length, pmod, xxhash64

from heartwood.llm.arrays import lookup_indices
from heartwood.llm.batches import chunks
from heartwood.llm.parcels import Shards
from heartwood.llm.words import Words, hash_words

SAMPLE_BYTES = 128 * 1024**2
CODEBOOK_WORDS = 2**19
CODEBOOK_WORD_BYTES = 32
# A key is a heavy hitter if it alone would fill this fraction of a shard. Only the top MAX_HEAVY_HITTERS are tracked.
HEAVY_HITTER_FRACTION = 1 / 8
MAX_HEAVY_HITTERS = 2**17


@dataclass(frozen=True)
class Codebook:
    """The most frequent words, with ids from 1 by descending frequency. Ids up to ``n_heavy`` are heavy hitters."""

    words: pa.Array
    n_heavy: int

    def keys(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or a negative 64-bit hash if it is not in the codebook."""
        keys = lookup_indices(words, self.words) + 1
        is_rare = keys == 0
        keys[is_rare] = (hash_words(words.filter(is_rare)) | 1 << 63).view(np.int64)
        return keys


@dataclass(frozen=True)
class CorpusSample:
    """The sampled ``texts``, with ``shards`` sized for the full corpus."""

    texts: DataFrame
    shards: Shards

    def codebook(self, split: Callable[[pa.Array], Words]) -> Codebook:
        """Tokenize the sample with ``split`` and build a codebook from words that occur more than once."""

        def count_words(texts: pa.Array) -> list:
            words = split(texts)
            return [words.distinct, words.frequencies()]

        short_words = self._counts(count_words, "string").filter(
            octet_length("key") <= CODEBOOK_WORD_BYTES
        )
        top_words = _get_top_keys(short_words, CODEBOOK_WORDS)
        counts = top_words["n"].to_numpy()
        n_heavy = np.count_nonzero(
            counts >= HEAVY_HITTER_FRACTION * counts.sum() / self.shards.count
        )
        return Codebook(
            top_words["key"].combine_chunks().cast(pa.string()), int(n_heavy)
        )

    def heavy_keys(self, extract_keys: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
        """Return the heavy hitters among the 64-bit keys produced by ``extract_keys``, one key per record."""
        min_fraction = HEAVY_HITTER_FRACTION / self.shards.count

        def count_heavy_keys(texts: pa.Array) -> list:
            """Count only this chunk's heavy hitters, since a global heavy hitter must be heavy in some chunk."""
            keys, counts = np.unique(
                extract_keys(texts).astype(np.int64), return_counts=True
            )
            is_heavy = counts >= max(3, min_fraction * counts.sum())
            return [keys[is_heavy], counts[is_heavy]]

        return _get_top_keys(
            self._counts(count_heavy_keys, "bigint"), MAX_HEAVY_HITTERS
        )["key"].to_numpy()

    def _counts(self, count: Callable[[pa.Array], list], key_type: str) -> DataFrame:
        def count_per_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                yield pa.record_batch(count(chunk["text"]), names=["key", "n"])

        return self.texts.mapInArrow(count_per_chunk, f"key {key_type}, n bigint")


def _get_top_keys(counts: DataFrame, limit: int) -> pa.Table:
    totals = counts.groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1")
    return totals.orderBy(desc("n"), "key").limit(limit).toArrow()


@contextmanager
def sample_corpus(corpus: DataFrame) -> Iterator[CorpusSample]:
    """Measure a corpus with ``text`` and ``doc`` columns, and cache about ``SAMPLE_BYTES`` of it until exit."""
    text_bytes = corpus.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    sample_hash = pmod(xxhash64("doc", octet_length("text")), lit(max(text_bytes, 1)))
    texts = corpus.filter(sample_hash < SAMPLE_BYTES).select("text").persist()
    try:
        yield CorpusSample(texts, Shards.for_text(corpus.sparkSession, text_bytes))
    finally:
        texts.unpersist()
