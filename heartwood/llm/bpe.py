"""Corpus-scale byte-pair encoding (BPE) and decoding, with token ids identical to the ``tokenizers`` library.

A small set of frequent words makes up most text, so their BPE merges are computed once. The results are compiled into
a transducer lexicon that all workers on an executor memory-map from one file. All other words are merged on the fly,
so the lexicon affects performance but never the output.

Token ids are stored as one binary value per text: little-endian unsigned 32-bit integers, the format trainers read.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, make_valid_utf8, octet_length
from tokenizers import Regex, normalizers, pre_tokenizers

from heartwood.errors import HeartwoodError, MissingArtifactError
from heartwood.functions.columns import column, quoted
from heartwood.llm.arrays import Ragged, lengths_to_offsets, lookup_indices, scatter_sum
from heartwood.llm.batches import chunks, with_chunk_results
from heartwood.llm.lexicon import Arrays, MappedArrays, compile_lexicon, transduce
from heartwood.llm.merges import SHORT_WORD_BYTES, merge_table, merge_words
from heartwood.llm.words import Words, text_or_empty
from heartwood.operators.tables import require_columns

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 2**17
ID_BYTES = 4

# Preprocessing settings of the supported tokenizers: lowercasing byte-level BPE with an end-of-word suffix.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Fast path: Latin and Cyrillic words with optional trailing punctuation split the same way in every Unicode version.
_TRAILING_PUNCTUATION = '.,;:!?")'
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+[{_TRAILING_PUNCTUATION}]*$"


def n_tokens(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def _byte_characters() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, else a code point from U+0100 up."""
    fallback_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _read_tokenizer(path: str | None) -> tuple[Arrays, dict[str, int]]:
    """Load and validate a tokenizer file. Return its merge table with each id's token string, and the special ids."""
    file = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_TOKENIZER))
    if not file.is_file():
        raise MissingArtifactError(
            f"Cannot find the tokenizer at {file}. Pass its path or set TOKENIZER_DIR."
        )
    config = json.loads(file.read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"] != {"type": "Sequence", "normalizers": _NORMALIZERS}
        or config["pre_tokenizer"]
        != {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        or config["decoder"]
        or not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token["normalized"] or token["single_word"] for token in added_tokens)
        or not all(
            re.fullmatch(r"<\|\w+\|>", token["content"]) for token in added_tokens
        )
    ):
        raise HeartwoodError(
            f"{file} is not a lower-casing byte-level BPE tokenizer with marked word ends."
        )

    vocab = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    table = merge_table(
        [vocab[character] for character in _byte_characters()],
        [
            vocab[character + model["end_of_word_suffix"]]
            for character in _byte_characters()
        ],
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges],
    )
    id_to_token = {token_id: token for token, token_id in (vocab | specials).items()}
    token_bytes = Ragged.of_bytes(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1)))
    )
    return {
        **table,
        "spelling_lengths": token_bytes.lengths,
        "spellings": token_bytes.values,
    }, specials


def _pieces(words: pa.Array, specials: dict[str, int]) -> Words:
    """Pre-tokenize whitespace-delimited words into the pieces BPE merges separately. Special tokens stay intact."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    plain_idx = np.flatnonzero(is_plain)
    fallback_idx = np.flatnonzero(~is_plain)
    lowercased = pc.utf8_lower(words.take(plain_idx))
    letters = pc.ascii_rtrim(lowercased, _TRAILING_PUNCTUATION)
    word_bytes = Ragged.of_bytes(lowercased)
    letter_lengths = pc.binary_length(letters).to_numpy()
    punct_idx = np.flatnonzero(letter_lengths < word_bytes.lengths)
    n_punct = (word_bytes.lengths - letter_lengths)[punct_idx]
    punct = Ragged.cut(
        word_bytes.values,
        lengths_to_offsets(word_bytes.lengths)[punct_idx + 1] - n_punct,
        n_punct,
    ).to_binary()

    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str
    split = pre_tokenizers.Split(Regex(_SPLIT), "removed", invert=True).pre_tokenize_str
    split_specials = re.compile(
        f"({'|'.join(map(re.escape, specials)) or '(?!)'})"
    ).split

    def pre_tokenize(word: str) -> list[str]:
        parts = (
            [(part, None)] if part in specials else split(normalize(part))
            for part in split_specials(word)
        )
        return [piece for part in parts for piece, _ in part]

    fallback = list(
        map(pre_tokenize, words.take(fallback_idx).to_numpy(zero_copy_only=False))
    )
    word_idx = np.concatenate(
        [
            plain_idx,
            plain_idx[punct_idx],
            np.repeat(fallback_idx, np.fromiter(map(len, fallback), np.int64)),
        ]
    )
    pieces = pa.concat_arrays(
        [
            letters,
            punct.view(pa.string()),
            pa.array(chain.from_iterable(fallback), pa.string()),
        ]
    )
    encoded = pieces.dictionary_encode()
    piece_idx = encoded.indices.to_numpy()[np.argsort(word_idx, kind="stable")]
    return Words(
        encoded.dictionary, piece_idx, np.bincount(word_idx, minlength=len(words))
    )


def _frequent_pieces(
    texts: DataFrame, specials: dict[str, int], limit: int
) -> list[bytes]:
    """Return the most frequent pieces in the corpus. Each chunk skips words that occur only once in it."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.of(chunk.column(0))
            frequencies = words.frequencies()
            is_repeated = frequencies > 1
            pieces = _pieces(words.distinct.filter(is_repeated), specials)
            totals = scatter_sum(
                pieces.places,
                np.repeat(frequencies[is_repeated], pieces.counts),
                len(pieces.distinct),
            )
            yield pa.record_batch(
                {"piece": pieces.distinct.cast(pa.binary()), "n": totals}
            )

    counts = texts.mapInArrow(count_pieces, "piece binary, n bigint").filter(
        octet_length("piece") <= SHORT_WORD_BYTES
    )
    ranked = (
        counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(desc("n"), "piece")
    )
    return sorted(ranked.limit(limit).toArrow()["piece"].to_pylist())


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder backed by a merge table, vocabulary and lexicon that tasks memory-map on demand."""

    arrays: MappedArrays
    specials: dict[str, int]

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer: str | None = None,
        text: str = "text",
        lexicon_words: int = LEXICON_WORDS,
    ) -> "BytePairCodec":
        """Build a codec from a tokenizer file (by default in ``TOKENIZER_DIR``) and the frequent words in ``docs``.

        Encoding is still exact for text outside ``docs``.
        """
        table, specials = _read_tokenizer(tokenizer)
        texts = require_columns(docs, [text]).select(
            make_valid_utf8(text_or_empty(text)).alias("text")
        )
        words = _frequent_pieces(texts, specials, lexicon_words)
        lexicon = compile_lexicon(
            words, merge_words(table, Ragged.of_bytes(pa.array(words, pa.binary())))
        )
        return cls(
            MappedArrays.publish(docs.sparkSession, "lexicon", {**table, **lexicon}),
            specials,
        )

    def encode(
        self, docs: DataFrame, text: str = "text", output: str = "ids"
    ) -> DataFrame:
        """Add or replace the ``output`` column with the token ids of each full text. Requires no shuffle.

        Null, empty and blank texts produce no ids. Special tokens are never added, but any found in the text are
        encoded. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
        """
        texts = make_valid_utf8(text_or_empty(text))
        return with_chunk_results(
            require_columns(docs, [text]),
            self._encode,
            f"{quoted(output)} binary",
            texts,
        )

    def decode(
        self, df: DataFrame, ids: str = "ids", output: str = "decoded"
    ) -> DataFrame:
        """Decode each row's ids into space-separated tokens. Null is treated as empty, and unknown ids are skipped."""
        return with_chunk_results(
            require_columns(df, [ids]),
            self._decode,
            f"{quoted(output)} string",
            column(ids),
        )

    def _encode(self, texts: pa.Array) -> list[pa.Array]:
        arrays = self.arrays.open()
        words = Words.of(texts)
        pieces = _pieces(words.distinct, self.specials)
        piece_bytes = Ragged.of_bytes(pieces.distinct)
        special_matches = lookup_indices(
            pieces.distinct, pa.array(self.specials.keys(), pa.string())
        )
        special_idx = np.flatnonzero(special_matches >= 0)
        regular_idx = np.flatnonzero(special_matches < 0)
        special_token_ids = np.fromiter(self.specials.values(), np.int64)[
            special_matches[special_idx]
        ]

        lexicon_hits, lexicon_token_ids = transduce(
            arrays, piece_bytes.take(regular_idx)
        )
        miss_idx = np.delete(regular_idx, lexicon_hits)
        lengths, ids = Ragged.interleave(
            (regular_idx[lexicon_hits], lexicon_token_ids),
            (miss_idx, merge_words(arrays, piece_bytes.take(miss_idx))),
            (special_idx, Ragged(np.ones_like(special_idx), special_token_ids)),
        )
        ids_by_word = (
            Ragged(lengths, ids.astype("<u4"))
            .take(pieces.places)
            .regroup(pieces.counts)
        )
        return [ids_by_word.take(words.places).regroup(words.counts).to_binary()]

    def _decode(self, packed_ids: pa.Array) -> list[pa.Array]:
        arrays, (n_bytes, id_bytes) = self.arrays.open(), Ragged.of_bytes(packed_ids)
        token_bytes = Ragged(arrays["spelling_lengths"], arrays["spellings"])
        ids = id_bytes.view("<u4")
        in_vocab = np.append(token_bytes.lengths, 0).take(ids, mode="clip") > 0
        tokens = token_bytes.to_binary().view(pa.string()).take(ids[in_vocab])
        offsets = lengths_to_offsets(in_vocab)[lengths_to_offsets(n_bytes // ID_BYTES)]
        return [pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")]
