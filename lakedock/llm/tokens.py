"""Batch tokenization that produces the same ids as encoding each text with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from itertools import count, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakedock.llm.words import unflatten_bytes, flatten_bytes

# NumPy dtype of a token id.
ID = np.dtype("<u4")

Built = TypeVar("Built")

_MAX_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64

# UTF-8 lead byte of the Latin-1 letters, and also of the multiplication and division signs.
_LATIN_LEAD_BYTE = 0xC3
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _build_byte_alphabet() -> str:
    """Build the byte-to-character table: visible bytes map to themselves, the rest to code points from U+0100."""
    extra_code_points = count(0x100)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        )
        for byte in range(256)
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always starts a word, regardless of wider context."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    is_visible = (padded > 0x20) & (padded < 0x7F)
    is_non_space = is_visible | (padded == _LATIN_LEAD_BYTE)
    is_letter = ((padded | 0x20) >= ord("a")) & ((padded | 0x20) <= ord("z"))
    is_letter[1:] |= (padded[:-1] == _LATIN_LEAD_BYTE) & ((padded[1:] | 0x20) != 0xB7)
    is_newline = padded == ord("\n")

    is_start = (data == 0x20) & is_non_space[3:]
    is_start[offsets[1:][np.diff(offsets) > 0] - 1] = False
    is_start |= is_letter[1:-2] & (data > 0x20) & (data < ord("0"))
    is_start |= is_visible[1:-2] & is_newline[2:-1]
    is_start |= is_visible[:-3] & is_newline[1:-2] & is_non_space[2:-1]
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class CachedWordTokenizer(ABC):
    """Base class for tokenizers that split text into words and encode each word independently.

    Each distinct word is encoded once and cached, which is several times faster than encoding whole texts.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts produce no ids."""
        data, offsets = flatten_bytes(texts)
        starts = self._cuts(data, offsets)
        words = unflatten_bytes(data, starts).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_bytes(
            pa.array(self._remembered(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        return (
            ids.view(np.uint32).astype(ID, copy=False),
            id_offsets[np.searchsorted(starts, offsets)] // ID.itemsize,
        )

    @abstractmethod
    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id."""

    @abstractmethod
    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted, unique split points, including ``offsets``, that delimit independently encodable segments."""

    @abstractmethod
    def _encode_word(self, word: bytes) -> list[int]: ...

    def _remembered(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _MAX_REMEMBERED_WORDS // 2))
        cache = self._known
        encoded = list(map(cache.get, words))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[i]
            encoded[i] = array("I", self._encode_word(word)).tobytes()
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = encoded[i]
        return encoded


class BatchTokenizer(CachedWordTokenizer):
    """Encode texts without adding special tokens. ``tokenizer_json`` is the content of a tokenizer's JSON file.

    With ``plain_text``, special token strings are encoded as ordinary text. A standard byte-level BPE tokenizer
    encodes word by word; any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, plain_text: bool = False) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_text
        self._model = self._tokenizer.model
        self._by_word = self._encodes_words_alone(json.loads(tokenizer_json))
        self._alphabet = _build_byte_alphabet()

    @staticmethod
    def _encodes_words_alone(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            config.get("normalizer") is None
            and config["model"].get("type") == "BPE"
            and not config["model"].get("dropout")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config.get("added_tokens", [])
            )
        )

    def spellings(self) -> list[bytes]:
        char_to_byte = {char: bytes([byte]) for byte, char in enumerate(self._alphabet)}
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        return [
            b"".join(char_to_byte.get(char) or char.encode() for char in token or "")
            for token in tokens
        ]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _find_word_starts(data, offsets) if self._by_word else np.unique(offsets)

    def _encode_word(self, word: bytes) -> list[int]:
        if self._by_word and _LATIN_WORD.fullmatch(word):
            mapped_word, _ = charmap_decode(word, "strict", self._alphabet)
            return [token.id for token in self._model.tokenize(mapped_word)]
        return self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        ).ids


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily creates one ``factory(*args)`` per worker process, such as a caching tokenizer.

    Workers retain broadcast values across tasks, so the instance is cached inside the broadcast value. ``args``
    should be vocabulary files or similar inputs whose size does not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create
