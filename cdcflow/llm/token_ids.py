"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cdcflow.llm import arrays

_MAX_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 2048
_IS_LETTER, _IS_SIGN = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_letters, punctuation)
)


def read_tokenizer(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a ``tokenizers`` definition file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename),
        encoding="utf-8",
    ) as file:
        return file.read()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens cover the input bytes exactly and never cross the default pre-tokenizer's boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not (pre_tokenizer.add_prefix_space or model.dropout)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed pre-tokenizer splits: before a word's leading space, and between a letter and punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & arrays.is_between(data[1:], 0x21, 0x7E)
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_SIGN[data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same ids as tokenizing each text whole. Special token strings are treated as ordinary text.

    A byte-level tokenizer encodes a word independently of its context, so each distinct word is tokenized once and
    cached. The cache is cleared when it is full.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Texts must be valid UTF-8."""
        if not self._by_words:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, pa.list_(pa.uint32()))
            text_starts = slice(None)
        else:
            data, offsets = arrays.to_byte_buffers(texts)
            bounds = _word_bounds(data, offsets)
            words = arrays.to_binary_array(data, bounds).dictionary_encode()
            ids = self._ids_of(words.dictionary).take(words.indices)
            text_starts = np.searchsorted(bounds, offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_starts].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenise(words.take(cache_misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        return self._ids.take(cache_indices)

    def _tokenise(self, words: pa.Array) -> pa.Array:
        """Tokenize words in batches, recovering word boundaries from the tokens' byte lengths."""
        offsets = arrays.to_byte_buffers(words)[1]
        texts = words.view(pa.large_string()).to_numpy(False)
        ids = []
        for start, end in pairwise(arrays.run_offsets(offsets[:-1] // _BYTES_PER_CALL)):
            batch = [texts[start:end].tolist()]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        return arrays.to_list_array(
            ids,
            np.searchsorted(arrays.sizes_to_offsets(self._token_bytes[ids]), offsets),
        )
