"""Tokenization using a pretrained vocabulary file from the ``tokenizers`` library."""

import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quilltally.llm.rows import share

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Approximate number of bytes of text that callers pass per batch.
BYTES_PER_CALL = 4 << 20
# A worker clears its cache of encoded words when it exceeds this size.
REMEMBERED_BYTES = 64 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Produces the same ids as the tokenizer, without added special tokens, padding or truncation.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. In that case
    each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._ignores_spacing:
            return pa.array(
                [self._ids_of(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        probe = "It's  one,\ttwo\n\nor 3 \r\v\f(words) ! "
        per_word_ids = np.concatenate([self._ids_of(word) for word in probe.split()])
        return np.array_equal(self._ids_of(probe), per_word_ids)

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Search for cached words in the batch, so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        encoded = [
            self._encode_words(chunk)
            for chunk in batched(uncached_words.to_pylist(), 256)
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode the words as one string for speed, then split the ids at word boundaries."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([-1, *(len(word) + 1 for word in words)])
        list_offsets = np.searchsorted(
            [end for _, end in encoding.offsets], word_ends, "right"
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
        )


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an :class:`Encoder` that each Python worker reuses across tasks.

    ``vocabulary`` is the path to a tokenizer JSON file, which only needs to exist on the driver. It
    defaults to ``DEFAULT_VOCABULARY`` under the ``TOKENIZER_DIR`` environment variable's directory.
    """
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass a vocabulary file, or set TOKENIZER_DIR")
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return share(spark, Encoder(Path(vocabulary).read_text(encoding="utf-8")))
