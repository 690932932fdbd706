"""Tokenization shared by all corpus operators. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim

from heartwood.functions.columns import column
from heartwood.llm.arrays import lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_SPACE, " "))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), dtype=np.uint64, count=len(words)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: the vocabulary (``distinct``), indices into it (``places``) and ``counts`` per text."""

    distinct: pa.Array
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts, which must not be null."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(offsets).astype(np.int64),
        )

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.places, minlength=len(self.distinct))
