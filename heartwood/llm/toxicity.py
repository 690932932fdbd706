"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

Per-coordinate learning rates let the model learn a rare insult from a few examples, and L1 regularisation keeps most
weights at exactly zero (McMahan et al., "Ad Click Prediction", 2013). The model stores only the non-zero weights, and
scoring needs no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, make_valid_utf8, xxhash64

from heartwood.functions.columns import column, quoted
from heartwood.llm.arrays import Ragged, splitmix64, lengths_to_offsets
from heartwood.llm.batches import chunks, with_chunk_results
from heartwood.llm.words import Words, hash_words, text_or_empty
from heartwood.operators.tables import require_columns

# Unigrams and word pairs hash into separate halves, so the many pairs can't collide with an informative unigram.
HALF_HASH_SPACE = 2**23
BIAS_INDEX = 2 * HALF_HASH_SPACE
# Prefixes of these lengths serve as stems, so a word's weights generalise to its other inflections.
STEM_LENGTHS = (3, 4, 5, 6)
# Offsets between paired words: bigrams, plus skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Scale of a pair feature relative to a unigram. Pairs are more numerous and individually less informative.
PAIR_VALUE = 0.3
MIN_LOG_RATIO = 1.0

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    dtype=np.uint8,
)
_TYPOGRAPHIC_MARKS = "¡¿«»‹›“”„‘’‚…–—"


def _word_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize texts and return the words, plus a row of feature indices per distinct word: the word, then its stems.

    Features ignore case and punctuation. Indices are even; the next odd index marks a repeat of that word or stem.
    """
    lengths, content = Ragged.of_bytes(texts)
    words = Words.of(
        Ragged(lengths, _PUNCTUATION_TO_SPACE[content]).to_binary().view(pa.string())
    )
    terms = pc.utf8_trim(pc.utf8_lower(words.distinct), _TYPOGRAPHIC_MARKS)
    hashes = [hash_words(terms)]
    indices = np.arange(len(terms))
    for stem_length in reversed(STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(terms, 0, stem_length).dictionary_encode()
        terms = stems.dictionary
        indices = stems.indices.to_numpy()[indices]
        hashes.append(splitmix64(hash_words(terms) + stem_length)[indices])
    return words, (2 * np.column_stack(hashes) % HALF_HASH_SPACE).astype(np.uint32)


def _pair_features(word_hashes: np.ndarray, distance: int) -> np.ndarray:
    """Return the feature index of each pair of words that are ``distance`` positions apart."""
    mixed = (word_hashes[:-distance] * np.uint32(0x9E3779B1) + distance) ^ (
        word_hashes[distance:] * np.uint32(0x85EBCA77)
    )
    return HALF_HASH_SPACE + mixed * np.uint32(0xC2B2AE3D) // (2**32 // HALF_HASH_SPACE)


def _present(indices: np.ndarray) -> np.ndarray:
    """Deduplicate feature indices, adding the repeat feature for each word or stem that occurs more than once."""
    indices = np.sort(indices).astype(np.int64)
    is_repeat = indices[1:] == indices[:-1]
    indices[1:] += is_repeat & (indices[1:] & HALF_HASH_SPACE == 0)
    return indices[np.diff(indices, prepend=-1) != 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: feature indices (``coordinates``) and their non-zero log-odds ``weights``."""

    coordinates: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> "ToxicityModel":
        """Load a model from a table of ``coordinate`` and ``weight``, which has at most ``BIAS_INDEX + 1`` rows.

        An empty table yields a model that classifies every text as non-toxic.
        """
        rows = table.select("coordinate", "weight").toArrow() or pa.table(
            {"coordinate": [BIAS_INDEX], "weight": [-1.0]}
        )
        return cls(rows["coordinate"].to_numpy(), rows["weight"].to_numpy())

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add or replace the ``output`` column with the probability that each row's full text is toxic.

        Null and empty texts are scored as texts with no words. The score is deterministic and depends only on the
        text column. Empty input yields an empty result.
        """
        docs = require_columns(docs, [text])
        texts = make_valid_utf8(text_or_empty(text))
        return with_chunk_results(
            docs,
            lambda chunk: [self.probabilities(chunk)],
            f"{quoted(output)} double",
            texts,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score one chunk of texts."""
        words, coordinates = _word_features(texts)
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        word_hashes = coordinates[words.places, 0]
        has_weight = np.logical_or(
            self._dense[coordinates], self._dense[coordinates + 1]
        ).any(axis=1)
        positions = np.flatnonzero(has_weight[words.places])
        feature_keys = [
            (
                text_ids[positions, None] * BIAS_INDEX
                + coordinates[words.places[positions]]
            ).ravel()
        ]
        for distance in PAIR_DISTANCES:
            pairs = _pair_features(word_hashes, distance)
            positions = np.flatnonzero(self._dense[pairs])
            positions = positions[text_ids[positions] == text_ids[positions + distance]]
            feature_keys.append(text_ids[positions] * BIAS_INDEX + pairs[positions])
        text_ids, features = np.divmod(
            _present(np.concatenate(feature_keys)), BIAS_INDEX
        )
        return _sigmoid(
            np.bincount(text_ids, self._dense[features], len(texts))
            + float(self._dense[BIAS_INDEX])
        )

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(BIAS_INDEX + 1, dtype=np.float32)
        dense[self.coordinates] = self.weights
        return dense


class _Example(NamedTuple):
    """A labelled text, stored as word indices (``places``) into a feature lookup table shared across its chunk."""

    coordinates: np.ndarray
    places: np.ndarray
    label: float

    def features(self) -> np.ndarray:
        word_features = self.coordinates[self.places]
        pairs = (
            _pair_features(word_features[:, 0], distance) for distance in PAIR_DISTANCES
        )
        return _present(
            np.concatenate([word_features.ravel(), *pairs, np.uint32([BIAS_INDEX])])
        )


def _feature_values(examples: list[_Example]) -> np.ndarray:
    """Compute each feature's scale from the amount by which its class log-count ratio exceeds ``MIN_LOG_RATIO``.

    With this scaling (Wang and Manning, 2012), a few hundred examples are enough. Common words are scaled to zero, so
    no amount of benign text can outweigh an insult.
    """
    values = np.zeros(BIAS_INDEX + 1, dtype=np.float32)
    non_toxic = np.zeros(BIAS_INDEX + 1, dtype=np.float32)
    for example in examples:
        (values if example.label else non_toxic)[example.features()] += 1
    non_toxic *= (values.sum() + 1) / (non_toxic.sum() + 1)
    np.subtract(
        np.log1p(values, out=values), np.log1p(non_toxic, out=non_toxic), out=values
    )
    values -= MIN_LOG_RATIO
    values[HALF_HASH_SPACE:] *= PAIR_VALUE
    values[BIAS_INDEX] = 1
    return np.maximum(values, 0, out=values)


@dataclass(frozen=True)
class ToxicityLearner:
    """FTRL-Proximal hyperparameters and size limits for the training sample.

    The algorithm is sequential, so it runs in a single task on a random sample of at most ``max_rows`` untruncated
    texts. The sample is cut off after the chunk that reaches ``max_words``.
    """

    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 4
    max_rows: int = 20_000
    max_words: int = 12_000_000
    seed: int = 42

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents labelled 1 or 0 in ``labels``; see ``weights``."""
        return ToxicityModel.from_table(self.weights(docs, labels, key, text, label))

    def weights(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> DataFrame:
        """Return the trained weights as a table that can be saved, independent of row order and partitioning.

        Null keys, labels other than 0 or 1, and keys with conflicting labels are dropped. Documents are deduplicated
        by key, keeping the text that sorts last. The result is empty if there are no examples.
        """
        label_rows = require_columns(labels, [key, label], "The labels").select(
            column(key).alias("key"), column(label).try_cast("int").alias("label")
        )
        by_key = (
            label_rows.filter("key IS NOT NULL AND label IN (0, 1)")
            .groupBy("key")
            .agg(avg("label").alias("label"))
        )
        sort_keys = [xxhash64("key", lit(self.seed)), col("key")]
        texts = require_columns(docs, [key, text]).select(
            column(key).alias("key"), text_or_empty(text).alias("text")
        )
        valid_labels = by_key.filter("label IN (0, 1)").join(
            texts.select("key").distinct(), "key"
        )
        sample = texts.join(
            broadcast(valid_labels.orderBy(*sort_keys).limit(self.max_rows)), "key"
        )
        examples = sample.groupBy("key", "label").agg(
            make_valid_utf8(F.max("text")).alias("text")
        )
        single_partition = (
            examples.repartition(1)
            .sortWithinPartitions(*sort_keys)
            .select("text", "label")
        )
        return single_partition.mapInArrow(
            self._train, "coordinate bigint, weight double"
        )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> list[_Example]:
        examples, n_words = [], 0
        for chunk in chunks(batches):
            if n_words < self.max_words:
                words, coordinates = _word_features(chunk["text"])
                word_indices = np.split(
                    words.places, lengths_to_offsets(words.counts)[1:-1]
                )
                examples += map(
                    _Example,
                    repeat(coordinates),
                    word_indices,
                    chunk["label"].to_pylist(),
                )
                n_words += len(words.places)
        return examples

    def _train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = self._read(batches)
        rng = np.random.default_rng(self.seed)
        labels, scales = [example.label for example in examples], _feature_values(
            examples
        )
        coordinates = np.flatnonzero(scales)
        active = [
            coordinates.searchsorted(ids[scales[ids] > 0])
            for ids in map(_Example.features, examples)
        ]
        prior, scales = (
            np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 2)),
            scales[coordinates],
        )
        z_sums, n_sums = np.zeros((2, len(coordinates)))
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                ids = active[example_index]
                values = scales[ids]
                z = z_sums[ids]
                n = n_sums[ids]
                weights = self._solve(z, n)
                gradient = (
                    _sigmoid(prior + weights @ values) - labels[example_index]
                ) * values
                n_sums[ids] = new_n = n + gradient**2
                z_sums[ids] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
                )
        weights = self._solve(z_sums, n_sums) * scales
        weights[-1] += prior
        yield pa.record_batch({"coordinate": coordinates, "weight": weights}).filter(
            weights != 0
        )

    def _solve(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        )
