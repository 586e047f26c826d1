"""Tests for token files: round trips, random access and corruption detection."""

import io
import random
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from starcast.llm.kernels.seekable import (
    CorruptTokenFile,
    SeekableReader,
    SeekableWriter,
)
from starcast.llm.queries import WORD_BPE
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.workers import resolve_tokenizer_path
from tests.llm.support import (
    encode_with_reference_tokenizer,
    generate_text,
    unpack_token_ids,
)
from tests.support import assert_same_rows

DOCUMENTS = {-5: [1], 7: [70_000, 3, 2**32 - 1], 9: list(range(40)) * 9}


def expected_rows(rows):
    sorted_rows = sorted(row for row in rows if row[0] is not None)
    encodings = [
        [*encode_with_reference_tokenizer(WORD_BPE, text), 2] for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, encodings), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, encodings)
    ]


def read(spark, input_dir, doc_ids=None):
    rows = read_token_files(spark, str(input_dir), doc_ids).collect()
    return [(*row[:3], unpack_token_ids(row.token_ids)) for row in rows]


def write(docs_df, output_dir):
    return write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(WORD_BPE), 2, file_tokens=500
    )


def build_small_token_file():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, level=1)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def read_documents(content):
    reader = SeekableReader(io.BytesIO(content))
    encodings = reader.documents(np.arange(len(reader.doc_ids)))
    return {doc_id: ids.tolist() for doc_id, ids in zip(reader.doc_ids, encodings)}


def test_write_read_round_trip(spark, documents, tmp_path, odd_rows):
    output_dir = tmp_path / "a b%20c"
    write(documents(odd_rows), output_dir)
    assert_same_rows(read(spark, output_dir), expected_rows(odd_rows))
    with pytest.raises(FileExistsError):
        write(documents(odd_rows), output_dir)


def test_reads_only_requested_documents(spark, documents, tmp_path, many_tasks):
    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, 60)) for doc_id in rng.sample(range(100), 100)]
    manifest_df = write(documents(rows), tmp_path)
    expected = expected_rows(rows)
    assert manifest_df.count() > 8
    # Simulate an orphan file from a failed task, then corrupt the first document.
    Path(tmp_path, "tokens", "000000-0000-lost.zst").write_bytes(
        build_small_token_file()
    )
    assert_same_rows(read(spark, tmp_path), expected)
    with Path(tmp_path, "tokens", manifest_df.orderBy("start").first().file_name).open(
        "r+b"
    ) as file:
        file.seek(30)
        file.write(b"damage")

    assert_same_rows(
        read(spark, tmp_path, [1, 50, 51, 777]), [expected[n] for n in (1, 50, 51)]
    )
    assert read(spark, tmp_path, []) == []
    with pytest.raises(Exception, match="document 0 is damaged"):
        read(spark, tmp_path, [0])


def test_layout_follows_zstd_seekable_format():
    content = build_small_token_file()
    assert read_documents(content) == DOCUMENTS
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    ids_with_dtypes = zip(DOCUMENTS.values(), ("<u2", "<u4", "<u2"))
    assert decompressed == b"".join(
        np.array(ids, dtype).tobytes() for ids, dtype in ids_with_dtypes
    )


def test_corrupt_or_truncated_file_never_returns_wrong_data():
    content = build_small_token_file()
    for offset in range(len(content)):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 0x41]) + content[offset + 1 :]
        )
        for corrupted in flipped, content[:offset]:
            try:
                assert read_documents(corrupted) == DOCUMENTS
            except CorruptTokenFile:
                continue
