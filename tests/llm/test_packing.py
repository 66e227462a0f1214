"""Tests for sequence packing, verified by reassembling each document's token ids."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyline.llm import encoding
from tallyline.llm.jobs import PACKING_TOKENIZER, packed_sequences, read_table
from tallyline.llm.packing import split_power_of_two, pack_documents
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    " \n",
    "It's 12,5 ΟΔΟΣ İ ß é ́x\xa0y\x1cz\x85w\0 😀",
    "a<|endoftext|>b <|startoftext|> 'll 's",
    "x" * 5000,
]


def test_splits_length_into_powers_of_two():
    assert list(split_power_of_two(4096 + 37, 2048)) == [
        (0, 2048),
        (2048, 2048),
        (4096, 32),
        (4128, 4),
        (4132, 1),
    ]


def test_per_word_encoding_matches_tokenizer(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 500)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    rng = Random(1)
    parts = [
        *map(chr, range(0x140)),
        *" .,!'" * 20,
        *"stlé" * 20,
        *EDGE_CASE_TEXTS[1],
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    expected = [
        encoding.packed(tokenizer.encode(t, add_special_tokens=False).ids)
        for t in texts
    ]
    encoder = encoding.Encoder(tokenizer.to_str())
    assert list(encoder.encode(pa.array(texts))) == expected
    assert list(encoder.encode(pa.array(["", " "]))) == [b"", b""]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_each_token_exactly_once(spark, tokenizer_dir, tmp_path, name):
    rng = Random(3)
    texts = [
        None,
        "",
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 5000),
        *(generate_prose(rng, n) for n in range(20)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, list(enumerate(texts)))
    )
    output_dir = tmp_path / "buckets [1]"
    rows = pack_documents(
        docs_df, f"{tokenizer_dir}/{name}", 7, 64, str(output_dir)
    ).collect()

    ids_by_doc = defaultdict(list)
    for row in sorted(rows):
        assert (row.start, len(row.ids)) == (
            len(ids_by_doc[row.doc_id]),
            4 * row.length,
        )
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{name}").encode
    expected = [
        encode(text or "", add_special_tokens=False).ids + [7] for text in texts
    ]
    assert ids_by_doc == dict(enumerate(expected))
    assert all(row.doc_tokens == len(expected[row.doc_id]) for row in rows)
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert {path.name for path in output_dir.glob("length=*")} == {
        f"length={2**n}" for n in range(7)
    }


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/{PACKING_TOKENIZER}"
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")]), tokenizer_path, 1
    )
    assert collect_sorted_rows(packed_df.select("doc_id", "length")) == [
        (1, 2),
        (1, 2),
        (None, 2),
    ]
    assert packed_df.select("sequence_id").distinct().count() == 3
    assert pack_documents(create_documents_df(spark, []), tokenizer_path, 1).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(
            create_documents_df(spark, []), tokenizer_path, 1, max_length=1000
        )


def test_manifest_contains_checksum_of_each_chunk(spark, small_dir, tokenizer_dir):
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}").encode
    ids_by_doc = {
        row.doc_id: np.array(
            [*encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_table(spark, small_dir, "documents").collect()
    }
    chunks = packed_sequences(spark, small_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert 2048 % chunk.length == 0 and chunk.offset == 0
