"""Batch tokenization of full texts using a ``tokenizers`` vocabulary file."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartlift.llm import arrays

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Text is always split at a space between printable characters, so no chunk can contain this.
CHUNK_SEPARATOR = "! ?"
MAX_REMEMBERED_BYTES = 4 << 20
# The fast path's regex engine backtracks too deeply on much longer chunks.
MAX_CHUNK_BYTES = 20_000


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    vocab_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return spark.sparkContext.broadcast(vocab_file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(vocabulary: str) -> "Encoder":
    """Return the fastest encoder for the vocabulary JSON, cached per worker across tasks."""
    config = json.loads(vocabulary)
    return (
        ChunkEncoder(vocabulary)
        if _is_plain_byte_level(config)
        else Encoder(vocabulary)
    )


class Encoder:
    """Encoder for any ``tokenizers`` vocabulary. Never adds special tokens, truncates or pads."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, arrays.sizes_to_offsets([len(encoding) for encoding in encodings])

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends, in code points of the concatenated texts, and each text's
        token offsets. A token containing part of a character spans the whole character.
        """
        strings = texts.to_pylist()
        encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)
        offsets = arrays.sizes_to_offsets([len(encoding) for encoding in encodings])
        token_spans = chain.from_iterable(encoding.offsets for encoding in encodings)
        starts, ends = (
            np.fromiter(chain.from_iterable(token_spans), np.int64).reshape(-1, 2).T
        )
        shift = arrays.sizes_to_offsets([len(text) for text in strings])[
            arrays.offsets_to_segment_ids(offsets)
        ]
        return starts + shift, ends + shift, offsets


class ChunkEncoder(Encoder):
    """Byte-level BPE encoder that matches ``Encoder`` output and is about ten times as fast.

    No token crosses the boundary before a space adjacent to a printable character. Texts are split
    there into chunks, mostly words, and each distinct chunk is encoded once and cached.
    """

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special = {token.content: token_id for token_id, token in added_tokens.items()}
        char_to_byte = _byte_alphabet()
        ranks = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token_id not in added_tokens
        }
        self._separator = max([*ranks.values(), *added_tokens]) + 1
        self._merger = tiktoken.Encoding(
            "chunks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special | {CHUNK_SEPARATOR: self._separator},
        )
        self._token_bytes = np.zeros(self._separator, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._token_bytes[list(special.values())] = [
            len(token.encode()) for token in special
        ]
        self._forget()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.flatten_to_bytes(texts)
        chunk_offsets = _chunk_bounds(data, text_offsets)
        if np.diff(chunk_offsets).max(initial=0) > MAX_CHUNK_BYTES:
            return super().ids(texts)
        cache_indices = self._remember(arrays.binary_array(data, chunk_offsets))
        sizes = np.diff(self._id_bounds)[cache_indices]
        ids = self._ids[arrays.concat_ranges(self._id_bounds[cache_indices], sizes)]
        return (
            ids,
            arrays.sizes_to_offsets(sizes)[
                np.searchsorted(chunk_offsets, text_offsets)
            ],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = self.ids(texts)
        data, _ = arrays.flatten_to_bytes(texts)
        cumulative_chars = np.cumsum(arrays.is_utf8_start_byte(data), dtype=np.int32)
        byte_offsets = arrays.sizes_to_offsets(self._token_bytes[ids])
        starts = cumulative_chars[byte_offsets[:-1]] - 1
        return starts, cumulative_chars[byte_offsets[1:] - 1], offsets

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._id_bounds = np.zeros(1, np.int64)

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache unseen chunks, and return the cache index of every input chunk."""
        if self._chunks.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._chunks)
        codes, uniques = arrays.factorize(pa.concat_arrays([self._chunks, chunks]))
        uncached = (
            CHUNK_SEPARATOR.encode()
            .join([*uniques[n_cached:].to_numpy(False), b""])
            .decode()
        )
        encoded = self._merger.encode_to_numpy(uncached, allowed_special="all")
        separators = np.flatnonzero(encoded == self._separator)
        ends = len(self._ids) + separators - np.arange(len(separators))
        self._ids = np.concatenate([self._ids, np.delete(encoded, separators)])
        self._id_bounds = np.concatenate([self._id_bounds, ends])
        self._chunks = uniques
        return codes[n_cached:]


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_printable = arrays.is_between(data, "!", "~")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
        is_printable[:-2] | is_printable[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to their own value; other bytes use code points from U+0100 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer splits only on ``BYTE_LEVEL_PATTERN`` and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extras = [
        config["normalizer"],
        config["post_processor"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    extras += [model.get(name) for name in ("dropout", "continuing_subword_prefix")]
    extras += [
        model.get("end_of_word_suffix"),
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in config["added_tokens"]:
        extras += [
            " " in token["content"],
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or any(extras)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merge_ids == sorted(set(merge_ids))
        and _byte_alphabet().keys() <= model["vocab"].keys()
    )
