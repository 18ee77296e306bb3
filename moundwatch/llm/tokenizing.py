"""Batch tokenization with a byte-level BPE tokenizer, producing output identical to the `tokenizers` library.

Texts are split into chunks at guaranteed pre-token boundaries, roughly one per word. The chunks are deduplicated so
that the library tokenizes each only once, and the results are mapped back to the texts with vectorized operations.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from moundwatch.llm.arrays import to_binary_array, lengths_to_offsets, to_flat_bytes

TOKENIZER_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 32 * 2**20
_CHUNKS_PER_CALL = 128
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the serialized tokenizer to the executors. Its size is bounded by the vocabulary."""
    tokenizer = Tokenizer.from_file(str(path))
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or not re.fullmatch("[!-~]+", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not is_byte_level or tokenizer.normalizer is not None or is_context_sensitive:
        raise ValueError(f"{path} is not a plain byte-level tokenizer.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer.to_str())


class BulkTokenizer:
    """Executor-side wrapper for a broadcast tokenizer. As in the library, special tokens in a text are never split."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._specials = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(ord(special[0]) for special in self._specials),
            ]
        ] = False
        # Byte-level tokens and pre-tokens use one character per input byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memos: dict[str, tuple[pa.Array, pa.Array]] = {}

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        return self._by_chunk(texts, self._encode, pa.uint32())

    def pre_tokens(self, texts: pa.Array) -> pa.Array:
        """Return the list of pre-tokens for each text. BPE merges never cross pre-token boundaries."""
        return self._by_chunk(texts, self._pre_tokenize, pa.string())

    def n_pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""
        return (
            1
            if pre_token in self._specials
            else len(self._tokenizer.model.tokenize(pre_token))
        )

    def _encode(self, phrases: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_phrase = (
            encode([phrase], add_special_tokens=False)[0].ids for phrase in phrases
        )
        ids = np.fromiter(chain.from_iterable(ids_per_phrase), np.uint32)
        return pa.array(ids), self._token_bytes[ids]

    def _pre_tokenize(self, phrases: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        pre_token_list = []
        for part in chain.from_iterable(map(self._special_pattern.split, phrases)):
            pre_token_list += (
                [part]
                if part in self._specials
                else [pre_token for pre_token, _ in pre_tokenize(part)]
            )
        pre_tokens = pa.array(pre_token_list, pa.string())
        return pre_tokens, pc.utf8_length(pre_tokens).to_numpy()

    def _by_chunk(
        self, texts: pa.Array, tokenize_fn: Callable, token_type: pa.DataType
    ) -> pa.Array:
        """Tokenize texts chunk by chunk. `tokenize_fn` returns the tokens of uncached chunks and their byte lengths."""
        chunks, text_offsets = self._chunks(texts)
        cached_chunks, chunk_tokens = self._memos.pop(
            tokenize_fn.__name__, (chunks[:0], pa.array([], pa.list_(token_type)))
        )
        encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        data, byte_offsets = to_flat_bytes(encoded.dictionary[len(cached_chunks) :])
        tokens, lengths = tokenize_fn(self._phrases(data, byte_offsets))
        if lengths.sum() != len(data):
            raise ValueError(
                "The tokenizer dropped bytes, so its vocabulary is not byte-level."
            )
        token_offsets = np.searchsorted(
            lengths_to_offsets(lengths), byte_offsets
        ).astype(np.int32)
        chunk_tokens = pa.concat_arrays(
            [chunk_tokens, pa.ListArray.from_arrays(token_offsets, tokens)]
        )
        if encoded.dictionary.nbytes + chunk_tokens.nbytes <= _CACHE_BYTES:
            self._memos[tokenize_fn.__name__] = encoded.dictionary, chunk_tokens
        gathered = chunk_tokens.take(encoded.indices[len(cached_chunks) :])
        return pa.ListArray.from_arrays(
            gathered.offsets.take(text_offsets), gathered.values
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of chunks, and return it with each text's offset into that array."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, offsets
        )

    def _phrases(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        """Concatenate adjacent chunks wherever the tokenizer is guaranteed to split them again, to reduce call overhead."""
        starts_phrase = ~self._safe_cuts(data, offsets)[offsets]
        starts_phrase[::_CHUNKS_PER_CALL] = True
        return (
            phrase.decode()
            for phrase in to_binary_array(data, offsets[starts_phrase]).to_pylist()
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the last space or newline before each word, which starts a pre-token in any context."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_indices] = self._starts_word[
            data[whitespace_indices + 1]
        ]
        is_boundary[offsets - 1] = False
        return is_boundary
