"""Normalize and pre-tokenize text into words for BPE merging, as configured in a tokenizer file."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardscore.llm.batches import build_list_array, substitute
from wardscore.llm.bpe.merges import byte_alphabet

# Configuration of tokenizers that lowercase text, drop whitespace and split letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

# Latin, Cyrillic and Chinese letters that are stable across Unicode versions, and ASCII punctuation except the apostrophe.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ一-龥"
_PLAIN_PUNCTUATION = r"!-&(-/:-@\[-`{-~"
_PLAIN_CHUNK = f"^(?P<before>[{_PLAIN_PUNCTUATION}]*)(?P<letters>[{PLAIN_LETTERS}]*)(?P<after>[{_PLAIN_PUNCTUATION}]*)$"


class PreTokenizer:
    """Split text into words, with a fast path for tokenizers that drop whitespace.

    The fast path deduplicates whitespace-delimited chunks so that each is split only once. Most chunks are plain
    letters with surrounding punctuation and are split with a vectorized regex. The remaining chunks, and full texts
    for other tokenizers, fall back to the normalizer and pre-tokenizer defined in the tokenizer file.
    """

    def __init__(self, config: dict):
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("Only added tokens that match literally are supported")
        self.special_ids = {
            _encode_special_token(token["content"]): token["id"]
            for token in added_tokens
        }
        self._special = (
            "|".join(re.escape(token["content"]) for token in added_tokens)
            or r"[^\s\S]"
        )

        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.steps = Tokenizer.from_str(json.dumps(config | empty_model_config))
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = config["pre_tokenizer"].get("pretokenizers")
        self._drops_space = (normalizers, pre_tokenizers) == (
            _WORD_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        )
        self._byte_of = {ord(char): byte for byte, char in enumerate(byte_alphabet())}

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct words as bytes, and each text as a list of indices into those words."""
        if not self._drops_space:
            words = self._split_each(texts)
            dict_array = words.flatten().dictionary_encode()
            return dict_array.dictionary, pa.ListArray.from_arrays(
                words.offsets, dict_array.indices
            )
        chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = chunks.flatten().dictionary_encode()
        words, word_indices_by_chunk = self._split_chunks(dict_array.dictionary)
        return words, substitute(
            pa.ListArray.from_arrays(chunks.offsets, dict_array.indices),
            word_indices_by_chunk,
        )

    def _split_chunks(self, chunks: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        matches = pc.extract_regex(chunks, _PLAIN_CHUNK)
        is_plain = pc.and_not(
            matches.is_valid(), pc.match_substring_regex(chunks, self._special)
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_rows = np.flatnonzero(is_plain)
        fallback_rows = np.flatnonzero(~is_plain)
        fallback_words = self._split_each(chunks.take(fallback_rows))

        groups = [
            pc.utf8_lower(group).cast(pa.binary())
            for group in matches.take(plain_rows).flatten()
        ]
        words = pa.concat_arrays([*groups, fallback_words.flatten()])
        chunk_ids = np.concatenate(
            [
                *[plain_rows] * len(groups),
                np.repeat(fallback_rows, fallback_words.value_lengths().to_numpy()),
            ]
        )
        non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
        dict_array = words.take(
            non_empty[np.argsort(chunk_ids[non_empty], kind="stable")]
        ).dictionary_encode()
        return dict_array.dictionary, build_list_array(
            np.bincount(chunk_ids[non_empty], minlength=len(chunks)), dict_array.indices
        )

    def _split_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._split_one(text) for text in texts.to_pylist()], pa.list_(pa.binary())
        )

    def _split_one(self, text: str) -> list[bytes]:
        words = []
        normalizer = self.steps.normalizer
        pre_tokenizer = self.steps.pre_tokenizer
        for i, segment in enumerate(re.split(f"({self._special})", text)):
            if i % 2:
                words.append(_encode_special_token(segment))
            elif segment:
                pre_tokens = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                words += [
                    word.translate(self._byte_of).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words


def _encode_special_token(content: str) -> bytes:
    """Prefix the token with 0xFF, which never occurs in UTF-8, so it cannot collide with an ordinary word."""
    return b"\xff" + content.encode()
