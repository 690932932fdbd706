"""Exact substring deduplication using super-k-mer partitioning.

A window is ``width`` consecutive words. Its minimiser is the smallest hash among the shorter n-grams inside it, so
equal windows have equal minimisers, and adjacent windows usually share one. A run of windows with the same minimiser
(a super-k-mer) is shuffled to that minimiser's shard as one packed string, so each word is sent about three times
instead of ``width`` times. Each shard sorts its windows by their words, so hash collisions can't cause false matches.

Two measures prevent skew from frequent content. Duplicates within a chunk are resolved map-side, so those windows
aren't shuffled, and windows with a heavy-hitter minimiser are partitioned individually by their own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, flatten, when

from heartwood.functions.columns import column, make_unique_name
from heartwood.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    find_runs,
)
from heartwood.llm.batches import chunks, release_memory, with_chunk_results
from heartwood.llm.corpus_sample import Codebook, sample_corpus
from heartwood.llm.parcels import PAYLOAD_SCHEMA, Records, Shards, unpack_by_kind
from heartwood.llm.words import Words, text_or_empty
from heartwood.operators.tables import require_columns

WINDOW_WORDS = 20
# An odd base for polynomial hashes modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def _phrase_hashes(keys: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of every n-gram of ``length`` words."""
    count = max(len(keys) - length + 1, 0)
    sums = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(
        splitmix64(keys) * np.cumprod(np.full(len(keys), _HASH_BASE, dtype=np.uint64)),
        out=sums[1:],
    )
    return (sums[length:] - sums[:count]) * np.cumprod(
        np.full(count, pow(_HASH_BASE, -1, 2**64), dtype=np.uint64)
    )


def _minimisers(keys: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimiser of each window, using n-grams a quarter of the window width (rounded up)."""
    ngram_size = -(-width // 4)
    min_hashes = _phrase_hashes(keys, ngram_size)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.view(np.int64)


@dataclass(frozen=True)
class _Windows:
    """Sliding word windows. ``at`` is each window's offset in the flat word array, and ``start`` its offset in ``doc``."""

    at: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    width: int

    @classmethod
    def of(
        cls,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray | int,
        width: int,
    ) -> "_Windows":
        """Build the windows of concatenated word sequences, given each sequence's start offset in its document."""
        offsets = lengths_to_offsets(lengths)[:-1]
        counts = np.maximum(lengths - width + 1, 0)
        positions = concat_ranges(offsets, counts)
        return cls(
            positions,
            np.repeat(doc_ids, counts),
            positions + np.repeat(starts - offsets, counts),
            width,
        )

    def repeated(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of windows that duplicate an earlier one. Hashes only prefilter candidates for the full sort."""
        hashes = _phrase_hashes(word_ids, self.width)[self.at]
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = np.unique(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        is_duplicate = np.zeros(len(hashes), dtype=bool)
        if len(duplicate_hashes):
            candidates = np.flatnonzero(lookup_indices(hashes, duplicate_hashes) >= 0)
            candidates = candidates[
                np.lexsort((self.start[candidates], self.doc[candidates]))
            ]
            content = sliding_window_view(word_ids.astype(np.int32), self.width)[
                self.at[candidates]
            ]
            _, first, inverse = np.unique(
                content.view(f"V{4 * self.width}")[:, 0],
                return_index=True,
                return_inverse=True,
            )
            doc_ids = self.doc[candidates]
            starts = self.start[candidates]
            first_occurrence = first[inverse]
            is_duplicate[candidates] = (doc_ids > doc_ids[first_occurrence]) | (
                starts > starts[first_occurrence]
            )
        return is_duplicate

    def spans(self, mask: np.ndarray) -> Records:
        """Merge each run of consecutive windows selected by ``mask`` into one word span."""
        doc_ids, starts = self.doc[mask], self.start[mask]
        run_starts, lengths = find_runs(doc_ids, starts - np.arange(len(starts)))
        return {
            "doc": doc_ids[run_starts],
            "start": starts[run_starts],
            "end": starts[run_starts] + lengths + self.width - 1,
        }


@dataclass(frozen=True)
class _SuperKmers:
    """Map and reduce sides of the shuffle. Common words are dictionary-encoded, and the rest are sent as literals."""

    width: int
    shards: Shards
    codebook: Codebook
    heavy_minimisers: np.ndarray | None = None

    def minimisers_in(self, texts: pa.Array) -> np.ndarray:
        """Return the minimiser of every window in ``texts``."""
        words = Words.of(texts)
        windows = _Windows.of(words.counts, np.arange(len(texts)), 0, self.width)
        return _minimisers(
            self.codebook.keys(words.distinct)[words.places], self.width
        )[windows.at]

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield shuffle payloads of packed super-k-mers (``strings``) and chunk-local duplicate spans (``settled``)."""
        for chunk in chunks(batches):
            yield from self._parcels(
                Words.of(chunk["text"]), chunk["doc"].to_numpy()
            ).to_batches()
            release_memory()

    def _parcels(self, words: Words, doc_ids: np.ndarray) -> pa.Table:
        keys = self.codebook.keys(words.distinct)[words.places]
        local_spans, super_kmers = self._cut(words, keys, doc_ids)
        shard_ids = self.shards.of(super_kmers.pop("route"))
        super_kmers |= self._pack(
            words, keys, super_kmers.pop("at"), super_kmers.pop("length")
        )
        return pa.concat_tables(
            [
                self.shards.parcels("strings", shard_ids, super_kmers),
                self.shards.parcels(
                    "settled", self.shards.of(local_spans["doc"]), local_spans
                ),
            ]
        )

    def _cut(
        self, words: Words, keys: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[Records, Records]:
        """Return chunk-local duplicate spans and the super-k-mers to shuffle. Per-window arrays are freed on return."""
        windows = _Windows.of(words.counts, doc_ids, 0, self.width)
        is_duplicate = windows.repeated(words.places)
        local_spans = windows.spans(is_duplicate)
        positions = windows.at[~is_duplicate]
        del windows

        shard_keys = _minimisers(keys, self.width)[positions]
        is_heavy_hitter = lookup_indices(shard_keys, self.heavy_minimisers) >= 0
        if is_heavy_hitter.any():
            shard_keys[is_heavy_hitter] = _phrase_hashes(keys, self.width)[
                positions[is_heavy_hitter]
            ].view(np.int64)
        offsets = lengths_to_offsets(words.counts)
        rows = np.searchsorted(offsets, positions, side="right") - 1
        run_starts, n_windows = find_runs(
            shard_keys, positions - np.arange(len(positions)), doc_ids[rows]
        )
        rows = rows[run_starts]
        positions = positions[run_starts]
        super_kmers = {
            "doc": doc_ids[rows],
            "start": positions - offsets[rows],
            "at": positions,
            "route": shard_keys[run_starts],
        }
        return local_spans, super_kmers | {"length": n_windows + self.width - 1}

    @staticmethod
    def _pack(
        words: Words, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Records:
        is_rare = keys < 0
        literals = Ragged.of_bytes(
            pc.binary_join_element_wise(
                words.distinct.take(words.places[is_rare]), "", " "
            )
        )
        byte_offsets = lengths_to_offsets(literals.lengths)[lengths_to_offsets(is_rare)]
        byte_starts = byte_offsets[starts]
        return {
            "codes": Ragged.cut(np.maximum(keys, 0).astype(np.int32), starts, lengths),
            "spelled": Ragged.cut(
                literals.values,
                byte_starts,
                byte_offsets[starts + lengths] - byte_starts,
            ),
        }

    def find_repeats(self, payloads: pa.Table) -> pa.Table:
        """Return the duplicate spans in a shard's super-k-mers, plus the chunk-local spans routed to that shard."""
        span_batches = [unpack_by_kind(payloads, "settled")]
        super_kmers = unpack_by_kind(payloads, "strings")
        if super_kmers:
            lengths, word_ids = super_kmers["codes"]
            literals = pa.array(
                [super_kmers["spelled"].values.astype(np.uint8).tobytes()]
            ).view(pa.string())
            word_ids[word_ids == 0] = -1 - Words.of(literals).places
            windows = _Windows.of(
                lengths, super_kmers["doc"], super_kmers["start"], self.width
            )
            span_batches.append(windows.spans(windows.repeated(word_ids)))
        return pa.concat_tables(pa.table(spans) for spans in span_batches if spans)


def find_duplicate_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word spans that duplicate an earlier window, as ``doc``, ``start`` and ``end`` (exclusive).

    Windows are ordered by integer document key, then by position within the document. A document's spans may overlap.
    Documents with a null key can't be ordered and are excluded.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    keyed_df = require_columns(docs, [key, text]).filter(column(key).isNotNull())
    corpus = keyed_df.select(
        text_or_empty(text).alias("text"), column(key).cast("bigint").alias("doc")
    )
    with sample_corpus(corpus) as sample:
        plan = _SuperKmers(width, sample.shards, sample.codebook(Words.of))
        plan = replace(plan, heavy_minimisers=sample.heavy_keys(plan.minimisers_in))
    # Map-side deduplication depends on which rows share a chunk, so sort to keep task retries deterministic.
    payloads_df = corpus.sortWithinPartitions("doc", "text").mapInArrow(
        plan.send, PAYLOAD_SCHEMA
    )
    by_shard = plan.shards.deliver(payloads_df).groupBy("shard")
    return by_shard.applyInArrow(
        lambda shard: plan.find_repeats(shard), "doc bigint, start bigint, end bigint"
    )


def _remove_spans(text: bytes, spans: np.ndarray) -> tuple[int, int, bytes]:
    """Remove the words in ``spans`` and their trailing whitespace. Return (total words, removed words, new text)."""
    content = np.frombuffer(text, dtype=np.uint8)
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    n_words = len(word_starts)
    start_counts, end_counts = (
        np.bincount(bounds, minlength=n_words + 1)
        for bounds in np.minimum(spans, n_words).T
    )
    in_span = np.cumsum(start_counts - end_counts)[:-1] > 0
    cleaned = content[
        np.repeat(
            np.append(True, ~in_span), np.diff(word_starts, prepend=0, append=len(text))
        )
    ].tobytes()
    return (
        n_words,
        np.count_nonzero(in_span),
        cleaned.rstrip() if in_span[-1:].any() else cleaned,
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list:
    """Remove spans from a batch of texts. Rows without spans get a null text to avoid sending it back to the JVM."""
    results = [
        (
            _remove_spans(text, doc_spans.values.to_numpy().reshape(-1, 2))
            if doc_spans.is_valid
            else (len(text.split()), 0, None)
        )
        for text, doc_spans in zip(texts.to_pylist(), spans)
    ]
    return list(map(list, zip(*results)))


def remove_duplicate_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each row's text, and add ``n_words`` and ``n_removed``.

    Duplicates are detected on the original input, so the first occurrence of a passage is kept. Each word is removed
    with its trailing whitespace, and texts without duplicates are unchanged, as are null, empty and short texts and
    rows with a null key. An exact copy of an earlier text becomes empty. Long texts are not truncated. Rows that share
    a key are treated as one document: they aren't duplicates of each other, and the same positions are removed from
    all of them. Empty input gives empty output. Other columns pass through unless an added column overwrites them.
    """
    doc_col, spans_col, cleaned_col = (
        make_unique_name(name, docs.columns)
        for name in ("_doc", "_spans", "_remainder")
    )
    by_doc = find_duplicate_spans(docs, key, text, width).groupBy(
        col("doc").alias(doc_col)
    )
    spans_df = by_doc.agg(flatten(collect_list(array("start", "end"))).alias(spans_col))
    joined_df = docs.join(spans_df, column(key) == col(doc_col), "left")
    schema = f"n_words bigint, n_removed bigint, {cleaned_col} binary"
    cleaned_df = with_chunk_results(
        joined_df,
        _remove_spans_batch,
        schema,
        text_or_empty(text).cast("binary"),
        col(spans_col),
    )
    output_text = when(col("n_removed") > 0, col(cleaned_col).cast("string")).otherwise(
        column(text)
    )
    return cleaned_df.withColumn(text, output_text).drop(
        doc_col, spans_col, cleaned_col
    )
