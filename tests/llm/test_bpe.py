"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_documents,
)
from touchledger.errors import InputError
from touchledger.llm import queries
from touchledger.llm.bpe import BpeCodec, compile_lexicon, encode_texts, frequent_words
from touchledger.llm.bpe_vocabulary import Vocabulary
from touchledger.llm.transducer import Transducer

FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", "\x1c", "\u3000", "\u200b", "\0"),
    *(
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
        "l",
        "e",
        "the",
        "aaa",
        "Ünï",
        "字",
    ),
    *(
        "1",
        "2024",
        "½",
        "Ⅷ",
        "!",
        "...",
        "\u0301",
        "\U0001f600",
        "<|endoftext|>",
        "<|endof",
        "|>",
    ),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(queries.default_tokenizer().removeprefix("file://"))


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary.from_json(tokenizer_file.read_text())


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_edge_case_encoding_matches_reference_for_any_lexicon_size(
    library, vocabulary, lexicon_words
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        "a" * 5001,
        " " * 999 + "x",
        "".join(rng.choices("abcdefg", k=20_000)),
        "=-" * 700,
    ]
    texts += [
        f"a{chr(codepoint)}1{chr(codepoint)} {chr(codepoint)}"
        for codepoint in range(0xE000, 0x32400, 7)
    ]
    texts += [
        f"a{chr(codepoint)}1{chr(codepoint)}\t{chr(codepoint)}"
        for codepoint in range(0x3100)
    ]
    words = vocabulary.split(pa.array(texts[:500]))[0].unique()[:lexicon_words]
    ids = encode_texts(pa.array(texts), vocabulary, compile_lexicon(words, vocabulary))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_decoding_arbitrary_ids_matches_reference(library, vocabulary):
    rng = random.Random(2)
    candidate_ids = [*range(300), 50_256, 60_000]
    ids = [rng.choices(candidate_ids, k=rng.randrange(9)) for _ in range(3000)]
    expected = library.decode_batch(ids, skip_special_tokens=False)
    assert vocabulary.decode(pa.array(ids)).to_pylist() == expected


def test_transducer_shares_suffixes_and_supports_memory_mapping(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [7], b"ing": [8]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    Transducer.compile(entries).table.tofile(tmp_path / "lexicon")
    lexicon = Transducer.open(str(tmp_path / "lexicon"))
    is_known, word_indices, ids = lexicon.look_up(
        pa.array([b"talking", b"tal", b"walk", b"walks", b""])
    )
    assert is_known.tolist() == [True, False, True, False, False]
    assert sorted(zip(word_indices, ids)) == [(0, 2), (0, 8), (2, 1)]
    # The root, four states shared by both stems, "e", "i", "in", the penultimate and final states.
    assert lexicon.state_count == 10


def test_lexicon_uses_most_frequent_words(spark, vocabulary):
    docs = create_documents_df(spark, [(1, " a a b c"), (2, " a b c d"), (3, " a b")])
    assert sorted(frequent_words(docs, vocabulary, most=2).to_pylist()) == [
        b" a",
        b" b",
    ]


def test_edge_case_documents_round_trip(spark, library):
    rng = random.Random(3)
    documents = [*edge_case_documents(rng), (1, random_text(rng, 200_000))]
    docs = create_documents_df(spark, documents)
    codec = BpeCodec.for_corpus(docs, queries.default_tokenizer())
    round_trip_df = docs.withColumn("ids", codec.encode()).withColumn(
        "decoded", codec.decode()
    )
    expected = [
        (doc_id, len(library.encode(text or "").ids), text or "")
        for doc_id, text in documents
    ]
    assert row_multiset(
        round_trip_df.selectExpr("doc_id", "size(ids)", "decoded")
    ) == Counter(expected)


def test_report_matches_reference(spark, library, small_dir):
    expected = Counter()
    for doc_id, text in read_documents(small_dir):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert row_multiset(queries.token_round_trip(spark, small_dir)) == expected


def test_empty_input_returns_no_tokens(spark):
    docs = create_documents_df(spark, [])
    codec = BpeCodec.for_corpus(docs, queries.default_tokenizer())
    assert not docs.select(codec.encode()).collect()


def test_rejects_unsupported_tokenizer_type(tokenizer_file):
    with pytest.raises(InputError):
        Vocabulary.from_json(tokenizer_file.with_name("word_bpe_49k.json").read_text())
