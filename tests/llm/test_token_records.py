"""Tests for serializing token IDs as framed binary records."""

import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterlight.llm import jobs
from quarterlight.llm.token_encoding import Encoder
from quarterlight.llm.token_records import (
    frame_record,
    read_token_records,
    unframe_record,
    write_token_records,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, prose, read_table_rows, with_colliding_columns

WHITESPACE_CASES = [
    " lead",
    "trail  ",
    "a   b \n c\n\n d \t",
    "it's they 'll a 's",
    "x\u00a0 y\u3000 z\x1c w\x85 v",
    "a <|endoftext|> b  <|endoftext|>",
    "w" * 100 + " " + "w" * 100,
]


def tokenizer_file(name=jobs.DEFAULT_TOKENIZER):
    return os.path.join(os.environ[jobs.TOKENIZER_FOLDER_VARIABLE], name)


def reference_token_bytes(texts, tokenizer_path, end_id=0):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def test_exported_records_match_tokenizer_output(spark, any_corpus):
    source_rows = read_table_rows(any_corpus, "documents", "doc_id", "text")
    sequences = reference_token_bytes(
        [text or "" for _, text in source_rows], tokenizer_file()
    )
    result = jobs.token_export(spark, any_corpus).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in result],
        [
            (doc_id, len(token_bytes) // 4, zlib.crc32(token_bytes))
            for (doc_id, _), token_bytes in zip(source_rows, sequences)
        ],
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    offsets = np.cumsum([0, *(row.n_tokens for row in result)])
    assert [row.start for row in result] == offsets[:-1].tolist()


@pytest.mark.parametrize(
    "name, end_id", [(jobs.DEFAULT_TOKENIZER, 0), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_with_unusual_whitespace_other_tokenizers_and_large_ids(
    spark, out, name, end_id
):
    docs_df = with_colliding_columns(documents(spark, enumerate(WHITESPACE_CASES)))
    write_token_records(docs_df, out, tokenizer_file(name), end_id)
    actual = [
        row.ids for row in read_token_records(spark, out).orderBy("doc_id").collect()
    ]
    assert actual == reference_token_bytes(
        WHITESPACE_CASES, tokenizer_file(name), end_id
    )


@pytest.mark.parametrize("batch_size", [0, 1, 3, 200])
def test_splitting_texts_preserves_token_ids(batch_size):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    non_whitespace = [
        *"aZs17.,'|<_\x00\x7féàß²«“漢ぁ😀\u180e\u200b",
        "the",
        "'re",
        "ll",
        "<|endoftext|>",
    ]
    alphabet = [*whitespace, *non_whitespace * 2, *" \n" * 10]
    rng = random.Random(batch_size)
    encoder = Encoder(Path(tokenizer_file()).read_text("utf-8"), 70_000)
    batches = [
        [
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 30])))
            for _ in range(batch_size)
        ]
        for _ in range(100)
    ]
    actual = [
        token_bytes
        for texts in batches
        for token_bytes in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == reference_token_bytes(sum(batches, []), tokenizer_file(), 70_000)


@pytest.fixture
def record_files(spark, out, as_if_large):
    docs_df = documents(
        spark, [(doc_id, prose(40, doc_id)) for doc_id in reversed(range(60))]
    )
    write_token_records(docs_df, out, tokenizer_file(), file_bytes=600)
    return sorted(Path(out, "records").iterdir())


def test_files_can_be_scanned_in_doc_id_order_without_index(record_files):
    assert len(record_files) > 8
    data = b"".join(file.read_bytes() for file in record_files)
    doc_ids = []
    while data:
        record_end = struct.unpack_from("<Q", data)[0] + 16
        doc_ids.append(struct.unpack_from("<?q", unframe_record(data[:record_end]))[1])
        data = data[record_end:]
    assert doc_ids == list(range(60))


def test_shuffled_reads_are_reproducible_and_ignore_orphan_files(
    spark, out, record_files
):
    # Simulate an orphan file left by a task that failed mid-write.
    record_files[0].with_name("part-000000-00000-lost.rec").write_bytes(
        b"half a record"
    )
    unshuffled_ids, shuffled_ids, same_seed_ids, other_seed_ids = (
        [row.doc_id for row in read_token_records(spark, out, seed).collect()]
        for seed in (None, 1, 1, 2)
    )
    assert sorted(unshuffled_ids) == sorted(shuffled_ids) == list(range(60))
    assert shuffled_ids == same_seed_ids != other_seed_ids


def test_detects_corruption_at_any_byte():
    record = frame_record(b"payload")
    assert unframe_record(record) == b"payload"
    # Simulate corruption with a bit flip and a truncation at each byte offset.
    for i in range(len(record)):
        for corrupted in (
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
            record[:i],
        ):
            with pytest.raises(ValueError):
                unframe_record(corrupted)
