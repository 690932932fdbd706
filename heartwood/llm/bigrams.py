"""Partition the bigrams of a corpus into shards and count them per shard.

Words are encoded as 64-bit keys: 0 for a document boundary, a small id for a codebook word, and a negative hash for a
rare word. A bigram is partitioned by its rarer word, so that each rare word is needed in few shards. To limit skew,
bigrams of two heavy-hitter words are partitioned by both words, and heavy-hitter bigrams are salted by document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heartwood.llm.arrays import (
    factorize,
    splitmix64,
    lengths_to_offsets,
    lookup_indices,
    scatter_sum,
)
from heartwood.llm.batches import chunks
from heartwood.llm.corpus_sample import Codebook, sample_corpus
from heartwood.llm.parcels import Records, Shards, unpack_by_kind
from heartwood.llm.words import Words

BOUNDARY = 0
# Per-word training counts: occurrences, distinct successors, distinct predecessors, and successors seen exactly once
# and twice. In Chinese restaurant process terms, with one table per dish, the second and third are the tables in the
# word's restaurant and its customers in the parent restaurant.
COUNT_COLUMNS = ("count", "tables", "customers", "once", "twice")
VOCABULARY_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("word", "shard", "reseated", "first", *COUNT_COLUMNS)
)


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


@dataclass(frozen=True)
class Pairs:
    """Distinct bigrams with their training counts. ``context`` and ``word`` are indices into the sorted ``keys``."""

    keys: np.ndarray
    context: np.ndarray
    word: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, records: Records) -> tuple["Pairs", np.ndarray]:
        """Sum ``count`` by ``context`` and ``word``. Return the bigrams and each record's index into them."""
        keys, key_indices = factorize(
            np.concatenate([records["context"], records["word"]])
        )
        context, word = key_indices.reshape(2, -1)
        pairs, inverse = factorize(context * len(keys) + word)
        return (
            cls(
                keys,
                *np.divmod(pairs, len(keys)),
                scatter_sum(inverse, records["count"], len(pairs)),
            ),
            inverse,
        )

    def records(self, selection: np.ndarray | slice = slice(None)) -> Records:
        """Return the selected bigrams (all by default) as records."""
        context = self.keys[self.context[selection]]
        word = self.keys[self.word[selection]]
        return {"context": context, "word": word, "count": self.count[selection]}

    def by_context(self, values: np.ndarray) -> np.ndarray:
        """For each key, sum ``values`` over the bigrams that start with it."""
        return scatter_sum(self.context, values, len(self.keys))

    def by_word(self, values: np.ndarray) -> np.ndarray:
        """For each key, sum ``values`` over the bigrams that end with it."""
        return scatter_sum(self.word, values, len(self.keys))

    def tallies(self) -> Records:
        """Compute each key's partial ``COUNT_COLUMNS`` from these bigrams."""
        seen = self.count > 0
        once = self.count == 1
        twice = self.count == 2
        sums = (
            self.by_word(self.count),
            self.by_context(seen),
            self.by_word(seen),
            *map(self.by_context, (once, twice)),
        )
        return dict(zip(COUNT_COLUMNS, sums))


@dataclass(frozen=True)
class PairRouter:
    """Assigns bigrams to shards. Heavy hitters are counted under dedicated keys that follow the codebook's range."""

    shards: Shards
    codebook: Codebook | None
    n_common: int
    heavy_pairs: np.ndarray | None = None

    @classmethod
    def plan(cls, corpus: DataFrame) -> "PairRouter":
        """Sample a DataFrame of ``text`` and ``doc`` to choose the shards, codebook and heavy-hitter bigrams."""
        with sample_corpus(corpus) as sample:
            codebook = sample.codebook(_tokenize_lowercase)
            router = cls(sample.shards, codebook, len(codebook.words) + 1)
            heavy_keys = sample.heavy_keys(
                lambda texts: _common_pair_keys(router._pairs_in(texts)[0])
            )
        return replace(router, heavy_pairs=heavy_keys[heavy_keys >= 0])

    def for_shards(self) -> "PairRouter":
        """Return a copy without the codebook, which is only needed on the map side."""
        return replace(self, codebook=None)

    def heavy_places(self, records: Records) -> np.ndarray:
        """Return each record's index in ``heavy_pairs``, or -1 if it is not a heavy hitter."""
        return lookup_indices(_common_pair_keys(records), self.heavy_pairs)

    def heavy_with(self, counts: np.ndarray) -> Pairs:
        """Return the heavy-hitter bigrams with the given corpus-wide counts."""
        return Pairs.of(
            {
                "context": self.heavy_pairs >> 32,
                "word": self.heavy_pairs & 0xFFFFFFFF,
                "count": counts,
            }
        )[0]

    def _pairs_in(self, texts: pa.Array) -> tuple[Records, np.ndarray]:
        words = _tokenize_lowercase(texts)
        keys = np.insert(
            self.codebook.keys(words.distinct)[words.places],
            lengths_to_offsets(words.counts)[1:],
            BOUNDARY,
        )
        return {"context": np.roll(keys, 1), "word": keys}, words.counts + 1

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``tokens`` shuffle blocks: each token with its context, ``doc`` and a ``count`` of 1 if trained on."""
        for chunk in chunks(batches):
            tokens, lengths = self._pairs_in(chunk["text"])
            tokens |= {
                name: np.repeat(chunk[name].to_numpy(), lengths)
                for name in ("doc", "count")
            }
            shard_keys = np.maximum(
                tokens["context"].view(np.uint64), tokens["word"].view(np.uint64)
            )
            skewed_indices = np.flatnonzero(shard_keys <= self.codebook.n_heavy)
            skewed_pairs = {
                name: values[skewed_indices] for name, values in tokens.items()
            }
            salts = np.where(
                self.heavy_places(skewed_pairs) >= 0, skewed_pairs["doc"], 0
            )
            shard_keys[skewed_indices] = splitmix64(
                _common_pair_keys(skewed_pairs)
            ) + salts.view(np.uint64)
            yield from self.shards.parcels(
                "tokens", self.shards.of(shard_keys), tokens
            ).to_batches()

    def count_shard(self, parcels: pa.Table) -> pa.Table:
        """Count one shard's bigrams and return the results as shuffle blocks.

        Repeated bigrams (``dishes``) stay in this shard; partial word counts (``words``) are partitioned by word.
        """
        shard = parcels["shard"][0].as_py()
        pairs, _ = Pairs.of(unpack_by_kind(parcels, "tokens"))
        heavy_idx = self.heavy_places(pairs.records())
        local = replace(pairs, count=np.where(heavy_idx < 0, pairs.count, 0))
        repeated = local.count > 1
        repeated_pairs = local.records(repeated)

        words = {
            "word": local.keys,
            "reseated": local.by_context(repeated) + local.by_word(repeated) > 0,
            **local.tallies(),
        }
        heavy_counts = {
            "word": self.n_common + heavy_idx[heavy_idx >= 0],
            "count": pairs.count[heavy_idx >= 0],
        }
        zeros = np.zeros_like(heavy_counts["word"])
        words = {
            name: np.append(values, heavy_counts.get(name, zeros))
            for name, values in words.items()
        }
        words["needed_in"] = np.full(len(words["word"]), shard)
        return pa.concat_tables(
            [
                self.shards.parcels(
                    "dishes",
                    np.full(len(repeated_pairs["word"]), shard),
                    repeated_pairs,
                ),
                self.shards.parcels("words", self.shards.of(words["word"]), words),
            ]
        )


def _common_pair_keys(records: Records) -> np.ndarray:
    """Pack each bigram of two common words into one 64-bit key. Return -1 for other bigrams."""
    context = records["context"]
    word = records["word"]
    return np.where((context >= 0) & (word >= 0), context << 32 | word, -1)


def total_words(parcels: pa.Table) -> pa.Table:
    """Aggregate counts into ``VOCABULARY_SCHEMA`` rows: one per common word, and one per shard needing a rare word.

    Every row has the word's corpus-wide counts. ``first`` flags one row per word, and ``reseated`` flags rows where the
    word is part of a repeated bigram.
    """
    words = unpack_by_kind(parcels, "words")
    keys, first_indices, inverse = np.unique(
        words["word"], return_index=True, return_inverse=True
    )
    is_first = np.zeros(len(inverse), dtype=np.int64)
    is_first[first_indices] = 1
    columns = {
        "word": words["word"],
        "shard": words["needed_in"],
        "reseated": words["reseated"],
        "first": is_first,
    }
    columns |= {
        name: scatter_sum(inverse, words[name], len(keys))[inverse]
        for name in COUNT_COLUMNS
    }
    return pa.table(columns).filter((is_first == 1) | (words["word"] < 0))
