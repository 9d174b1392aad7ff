"""Encode and decode Arrow arrays using a byte-level BPE tokenizer file in the ``tokenizers`` library format."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardscore.llm.batches import build_list_array, substitute
from wardscore.llm.bpe.merges import MergeTable
from wardscore.llm.bpe.splitting import PreTokenizer
from wardscore.llm.bpe.transducer import Transducer

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"


class Codec:
    """BPE codec that matches ``tokenizers`` output with special-token insertion, truncation and padding disabled.

    The file is read once on the driver. Tasks receive its lookup tables, whose size depends only on the vocabulary.
    """

    def __init__(self, path: str | None = None):
        """Load the tokenizer at ``path``, defaulting to the word-level tokenizer in ``TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_bytes()
        )
        model = config["model"]
        unsupported = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or unsupported
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.splitter = PreTokenizer(config)
        self._merges = MergeTable(
            model["vocab"], model["merges"], model.get("end_of_word_suffix") or ""
        )

        id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    @property
    def vocabulary_size(self) -> int:
        return len(self._tokens)

    def encode(
        self, texts: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        """Encode each text as token IDs, looking words up in the lexicon and falling back to BPE merges."""
        words, word_indices = self.splitter.split(texts)
        if lexicon is None:
            return substitute(word_indices, self.encode_words(words))
        in_lexicon, cached_ids = lexicon.lookup(words)
        return substitute(
            word_indices,
            _interleave(
                in_lexicon, cached_ids, self.encode_words(words.filter(~in_lexicon))
            ),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode pre-tokenized words by applying BPE merges. Special tokens map directly to their IDs."""
        special_ids = self.splitter.special_ids
        is_special = pc.is_in(words, pa.array(list(special_ids), words.type)).to_numpy(
            zero_copy_only=False
        )
        merged_ids = self._merges.apply(words.filter(~is_special))
        encoded_specials = pa.array(
            [[special_ids[word]] for word in words.filter(is_special).to_pylist()],
            merged_ids.type,
        )
        return _interleave(is_special, encoded_specials, merged_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, keeping special tokens. Null and unknown IDs are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.vocabulary_size))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(ids)), lengths)[
                tokens.is_valid().to_numpy(zero_copy_only=False)
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(ids))
        token_lists = build_list_array(lengths, tokens)
        decoder = self.splitter.steps.decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(token_list) for token_list in token_lists.to_pylist()],
            pa.string(),
        )


def _interleave(
    mask: np.ndarray, true_rows: pa.ListArray, false_rows: pa.ListArray
) -> pa.ListArray:
    """Recombine rows that were split by ``mask``, restoring their original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_rows) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_rows, false_rows]).take(indices)
