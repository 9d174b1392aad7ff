import os
import re
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from wardscore.llm.bpe.codec import DEFAULT_TOKENIZER_FILE, Codec
from wardscore.llm.bpe.encoding import compile_lexicon, decode, encode
from wardscore.llm.bpe.splitting import PLAIN_LETTERS
from wardscore.llm.bpe.transducer import Transducer
from wardscore.llm.queries import bpe_round_trip

FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "e\u0301",
    "İ",
    "ΟΣ",
    "aaaaa",
]
TEXTS = st.lists(
    st.one_of(
        st.sampled_from([*FRAGMENTS, "The", "(", ").", "42", "ha" * 30]), st.text()
    )
).map("".join)


@cache
def both(file_name: str = DEFAULT_TOKENIZER_FILE) -> tuple[Codec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    return Codec(path), Tokenizer.from_file(path)


def encode_with_reference(
    text: str | None, file_name: str = DEFAULT_TOKENIZER_FILE
) -> list[int]:
    return both(file_name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file_name", [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(file_name, texts):
    codec, reference = both(file_name)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(text, file_name) for text in texts]
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_vectorized_split_matches_reference_for_all_supported_characters():
    chars = re.findall(f"[{PLAIN_LETTERS}\x00-\x7f]", "".join(map(chr, range(0xA000))))
    text = " ".join(f"{char} a{char}e {char}{char}, ,{char}" for char in chars)
    assert both()[0].encode(pa.array([text])).to_pylist() == [
        encode_with_reference(text)
    ]


@given(
    st.dictionaries(st.binary(max_size=4), st.lists(st.integers(0, 3), max_size=3)),
    st.lists(st.binary(max_size=4)),
)
def test_transducer_lookup_finds_exactly_the_compiled_entries(entries, extra_words):
    words = [*extra_words, *entries]
    found, ids = Transducer.compile(entries).lookup(pa.array(words, pa.binary()))
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_states_for_common_suffixes():
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # Expected states: initial, after any stem, after "i", "in" and "e", after any suffix, and final.
    assert Transducer.compile(entries).n_states == 7


def test_small_lexicon_is_memory_mapped_and_preserves_token_ids(spark):
    rows = [
        *((doc_id, prose(doc_id)) for doc_id in range(40)),
        (40, "a<|endoftext|>b <|endoftext|>"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "IDS")
    codec = both()[0]
    lexicon = compile_lexicon(docs, codec, max_words=50)
    assert isinstance(lexicon.open().array, np.memmap)
    assert lexicon.open().lookup(pa.array([b".", b"ba", b"unheard"]))[0].tolist() == [
        True,
        True,
        False,
    ]
    encoded = collect_rows(encode(docs, codec, lexicon), "text", "ids")
    assert len(encoded) == len(rows)
    assert all(ids == encode_with_reference(text) for text, ids in encoded)


def test_decode_skips_invalid_token_ids(spark):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])]
    decoded = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), both()[0]
    )
    assert_rows(decoded.drop("ids"), [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")])


def test_round_trip_digests_match_reference_on_sample_data(spark, sample_dir):
    def make_expected_row(doc_id: int, ids: list[int]) -> tuple:
        texts = " ".join(map(str, ids)), both()[1].decode(
            ids, skip_special_tokens=False
        )
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    docs = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_rows(
        bpe_round_trip(spark, sample_dir),
        [
            make_expected_row(doc_id, encode_with_reference(text))
            for doc_id, text in docs
        ],
    )


def test_empty_input(spark):
    assert collect_rows(encode(documents(spark, []), both()[0])) == []
