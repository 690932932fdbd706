"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from heartwood.errors import HeartwoodError, MissingArtifactError
from heartwood.llm.arrays import Ragged
from heartwood.llm.bpe import BytePairCodec
from heartwood.llm.lexicon import compile_lexicon, transduce
from heartwood.operators.tables import literal_table
from tests.helpers import get_physical_plan
from tests.llm.brute_force import pack_token_ids, token_ids, tokenizer
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    characters = list(
        map(
            chr,
            [
                *range(0x600),
                *range(0x1E00, 0x2200),
                *range(0x3000, 0x3010),
                0x1F600,
                0xAC01,
            ],
        )
    )
    parts = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "''t",
        "it",
        "12",
        ".",
        '")',
        " ",
        "aa",
    ]
    return [
        *ODD_TEXTS,
        " ".join(f"{char} A{char}. {char}{char}b" for char in characters),
        *(
            "".join(rng.choices(parts + rng.sample(characters, 4), k=30))
            for _ in range(300)
        ),
        "a" * 20_001,
        generate_text(1, 3000).replace(" ", "").replace(",", "").replace(".\n", ""),
        generate_text(2, 100_000),
    ]


def test_encode_and_decode_match_tokenizers_library(spark):
    texts = generate_edge_case_texts()
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")]),
        "ids",
        "decoded",
    )
    codec = BytePairCodec.compile(docs_df, lexicon_words=300)
    decoded_df = codec.decode(codec.encode(docs_df))
    assert get_physical_plan(decoded_df).count(
        "ArrowEvalPython"
    ) == 2 and "Exchange" not in get_physical_plan(decoded_df)
    result_rows = decoded_df.collect()
    assert len(result_rows) == len(texts) + 2
    for row in result_rows:
        ids = token_ids(row.text)
        assert (row.ids, row.decoded) == (
            pack_token_ids(ids),
            tokenizer().decode(ids, skip_special_tokens=False),
        )


def test_codec_compiles_from_empty_table_and_skips_unknown_ids(spark):
    codec = BytePairCodec.compile(documents(spark, []))
    assert codec.encode(documents(spark, [])).collect() == []
    encoded_rows = codec.encode(documents(spark, {1: None, 2: "Hello!"})).collect()
    assert [row.ids for row in encoded_rows] == [
        b"",
        pack_token_ids(token_ids("Hello!")),
    ]
    ids_df = literal_table(
        spark, [(None,), (pack_token_ids([320, 10**6, 49407]),)], "ids binary"
    )
    assert [row.decoded for row in codec.decode(ids_df).collect()] == [
        "",
        "a</w> <|endoftext|>",
    ]


def test_lexicon_shares_suffixes_and_rejects_unknown_words():
    words = sorted(
        stem + suffix
        for stem in (b"walk", b"talk", b"\xffalk")
        for suffix in (b"", b"ed", b"ing")
    )
    lexicon = compile_lexicon(words, Ragged(np.full(9, 2), np.arange(18)))
    assert len(lexicon["final"]) == len(b"walk") + len(b"e") + len(b"in") + 2
    matched_indices, ids = transduce(
        lexicon,
        Ragged.of_bytes(pa.array([b"", b"wal", *words[::-1], b"walks", b"walkedd"])),
    )
    assert matched_indices.tolist() == list(range(2, 11))
    assert ids.values.reshape(9, 2)[::-1].ravel().tolist() == list(range(18))


def test_rejects_unsupported_or_missing_tokenizer(spark, tmp_path):
    with pytest.raises(HeartwoodError, match="word ends"):
        BytePairCodec.compile(
            documents(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        )
    with pytest.raises(MissingArtifactError, match="tokenizer"):
        BytePairCodec.compile(documents(spark, []), str(tmp_path / "none.json"))
