"""Tests for tokenization, sequence packing and token files, using whole-text tokenizer output as the reference."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.builders import row_multiset, rows
from tests.llm.corpora import LONG_TEXT, make_corpus
from tripmart.llm import queries, tokenizing
from tripmart.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.tokenizing import TextEncoder, load_vocabulary

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZ  \n\t'.|<1éßΣİ×中́ \u0085 \x1c\N{GRINNING FACE}",
    "'s",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)
EDGE_CASE_DOCS = [
    (5, None),
    (-3, ""),
    (2**40, LONG_TEXT),
    (7, "twice"),
    (7, "twice"),
    (None, "no id"),
    (0, "naïve \n x"),
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(load_vocabulary(name, 0).definition)


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def named_encoder(request):
    vocabulary = load_vocabulary(request.param, 9)
    assert vocabulary.word_ends
    return request.param, TextEncoder(vocabulary)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 9) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 3)
    for text in ("one two three", "three four one"):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            name, text, 9
        )


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    definition = json.loads(load_vocabulary(BYTES, 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    vocabulary = load_vocabulary("other.json", 0, str(tmp_path))
    expected = Tokenizer.from_str(vocabulary.definition).encode("a,b").ids
    assert TextEncoder(vocabulary).encode(pa.array(["a,b"]))[0].tolist() == [
        *expected,
        0,
    ]


@given(st.lists(st.integers(1, 10), max_size=60))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, placements = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 10
        )
        placements[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 10)))) == placements


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    docs_df = make_corpus(spark, EDGE_CASE_DOCS)
    vocabulary = load_vocabulary(WORDS, 1)
    chunks_df = pack_documents(docs_df, vocabulary, capacity=500, group_bytes=200_000)
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCS:
        ids = reference_token_ids(WORDS, text, 1)
        expected.update(
            (doc_id, start, len(ids), checksum(ids[start : start + 500]))
            for start in range(0, len(ids), 500)
        )
    assert (
        row_multiset(chunks_df, "doc_id", "start", "doc_tokens", "crc32(ids)")
        == expected
    )
    repartitioned_chunks_df = pack_documents(
        docs_df.repartition(3), vocabulary, capacity=500, group_bytes=200_000
    )
    assert row_multiset(repartitioned_chunks_df.drop("ids")) == row_multiset(
        chunks_df.drop("ids")
    )
    assert rows(pack_documents(make_corpus(spark, []), vocabulary)) == []


def test_sequences_preserve_chunk_order_and_are_padded(spark):
    chunks_df = pack_documents(
        make_corpus(spark, [(1, "a"), (2, "a b c"), (3, "c")]),
        load_vocabulary(WORDS, 1),
        capacity=7,
    )
    a, b, c, end_id = reference_token_ids(WORDS, "a b c", 1)
    sequences = (
        assemble_sequences(chunks_df, 7, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [
        (row.doc_ids, row.offsets, unpack_token_ids(row.ids)) for row in sequences
    ] == [
        ([2, 1], [0, 4], [a, b, c, end_id, a, end_id, 9]),
        ([3], [0], [c, end_id, 9, 9, 9, 9, 9]),
    ]


def test_packing_query_covers_all_tokens_contiguously_with_little_padding(
    spark, larger_data_dir
):
    docs = rows(queries.read_documents(spark, larger_data_dir), "doc_id", "text")
    ids = {doc_id: reference_token_ids(WORDS, text, 1) for doc_id, text in docs}
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    chunks = queries.packed_pieces(spark, larger_data_dir).collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_per_doc[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == checksum(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        tokens_per_doc[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == tokens_per_sequence[chunk.sequence_id]
        tokens_per_sequence[chunk.sequence_id] += chunk.length
    assert tokens_per_doc == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(tokens_per_sequence.values()) == 2048 and sum(
        tokens_per_sequence.values()
    ) > 0.99 * 2048 * len(tokens_per_sequence)


@pytest.mark.parametrize(("end_id", "token_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_edge_cases_in_order(
    spark, tmp_path, end_id, token_type
):
    output_dir = tmp_path / "token files"
    write_token_files(
        make_corpus(spark, EDGE_CASE_DOCS),
        str(output_dir),
        load_vocabulary(BYTES, end_id),
        shards=3,
    )
    (output_dir / "shard-of-a-lost-task.tokens").write_bytes(b"made-up leftovers")
    sorted_docs = sorted(EDGE_CASE_DOCS, key=lambda doc: (doc[0] is None, doc[0]))
    ids = [reference_token_ids(BYTES, text, end_id) for _, text in sorted_docs]
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in sorted_docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == list(expected)

    shards = (
        spark.read.parquet(str(output_dir / "manifest")).orderBy("token_base").collect()
    )
    stored_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.shard}.tokens", token_type, "r")
            for shard in shards
        ]
    )
    assert len(shards) == 3 and stored_ids.tolist() == [
        token for tokens in ids for token in tokens
    ]


def test_empty_input_writes_no_shards_and_truncated_shard_raises(spark, tmp_path):
    vocabulary = load_vocabulary(BYTES, 0)
    write_token_files(make_corpus(spark, []), str(tmp_path / "empty"), vocabulary)
    assert rows(read_token_files(spark, str(tmp_path / "empty"))) == []
    write_token_files(
        make_corpus(spark, [(1, "some words")]), str(tmp_path), vocabulary
    )
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="do not match the manifest"):
        rows(read_token_files(spark, str(tmp_path)))


def test_token_file_index_covers_every_document(spark, data_dir):
    docs = sorted(rows(queries.read_documents(spark, data_dir), "doc_id", "text"))
    ids = [reference_token_ids(BYTES, text, 0) for _, text in docs]
    expected = zip(
        dict(docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert sorted(rows(queries.token_file_index(spark, data_dir))) == list(expected)
