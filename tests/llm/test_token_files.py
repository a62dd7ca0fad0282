"""Test Simple-8b encoding, the token file format, and stored tokens against tokenizer output."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridewait.llm import queries, token_files
from ridewait.llm.kernels import byte_bpe, simple8b
from ridewait.llm.kernels.arrays import lengths_to_offsets
from ridewait.llm.kernels.token_file import TokenFile, TokenFileWriter
from ridewait.llm.tables import BYTE_BPE_FILE, tokenizer_file
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_file(BYTE_BPE_FILE)
EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000aéà9.'語🙂"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "<|endoftext|>", "the"]

runs_of_ids = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=8
).map(
    lambda runs: np.array(
        [
            value
            for bits, n in runs
            for value in np.random.default_rng(n).integers(2**bits, size=n)
        ],
        np.uint32,
    )
)


def reference_simple8b_words(values):
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.COUNTS, simple8b.WIDTHS.tolist())
        ):
            if len(values) >= count and max(values[:count]) < 2**width:
                yield selector << 60 | sum(
                    v << n * width for n, v in enumerate(values[:count])
                )
                values = values[count:]
                break


@settings(deadline=None)
@given(
    runs_of_ids,
    st.sampled_from([1, 255, simple8b.ESCAPE, 2**32 - 1]),
    st.sampled_from([7, 500]),
)
def test_packing_is_greedy_within_blocks_and_lossless(ids, escape, block_size):
    packed = simple8b.pack(ids, escape, block_size)
    values = np.minimum(ids, escape).tolist()
    blocks = [
        list(reference_simple8b_words(values[start : start + block_size]))
        for start in range(0, len(ids), block_size)
    ]
    assert packed.words.tolist() == sum(blocks, [])
    assert packed.blocks[:, 1].tolist() == [*map(len, blocks)]
    assert (
        simple8b.unpack(packed.words, packed.escapes, escape).tolist() == ids.tolist()
    )


def test_reader_supports_range_reads_and_rejects_truncated_files():
    ids = np.random.default_rng(0).zipf(1.2, 5_000).clip(0, 2**32 - 1).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream)
    writer.append(pa.array([4, None]), ids[:1_500], lengths_to_offsets([1, 1_499]))
    writer.append(pa.array([-(2**62) - 1]), ids[1_500:], lengths_to_offsets([3_500]))
    writer.finish()
    content = stream.getvalue()

    file = TokenFile(pa.BufferReader(content))
    assert file.doc_ids.to_pylist() == [4, None, -(2**62) - 1]
    for start, stop in [
        (0, 5_000),
        (0, 0),
        (1_023, 1_025),
        (1_500, 1_501),
        (5_000, 5_000),
    ]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    for truncated in (content[:-1], content[8:], content[:3]):
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(truncated))


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 2_000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = byte_bpe.Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = EDGE_CASE_ROWS + [(doc_id, make_text(doc_id)) for doc_id in range(40, 0, -1)]
    docs = with_conflicting_columns(documents(spark, rows))
    token_files.write_token_files(
        docs, f"{tmp_path}/the ids", TOKENIZER_PATH, 50_256, file_tokens=500
    )
    assert len(list(tmp_path.glob("*/*.s8b"))) > 10
    (tmp_path / "the ids/lost-attempt.s8b").write_bytes(b"made up for the test")
    token_rows = (
        token_files.read_token_files(spark, f"{tmp_path}/the ids")
        .orderBy("start")
        .collect()
    )

    encode = Tokenizer.from_file(TOKENIZER_PATH).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 50_256])
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    assert [row.doc_id for row in token_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.start for row in token_rows] == lengths_to_offsets(
        [len(ids) for _, ids in actual]
    )[:-1].tolist()


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, data_dirs):
    docs = (
        pq.read_table(f"{data_dirs['sf0.01']}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    encodings = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        docs["text"], add_special_tokens=False
    )
    expected, start = [], 0
    for doc_id, encoding in zip(docs["doc_id"], encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(queries.token_files(spark, data_dirs["sf0.01"])) == expected
