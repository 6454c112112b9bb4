"""Encode text as packed little-endian 32-bit token IDs using a ``tokenizers`` file."""

import json
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import to_list_array
from tillhouse.llm.word_merges import ID_TYPE, BpeMerges

_WORD_CACHE_SIZE = 300_000
# Matches a word's leading Latin-1 letters, unless what follows could merge with or modify them.
_STEM_AND_REST = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]{1,32})(?P<rest>(?:[!-@\[-`{-~].*)?)$"
_PROBE_TEXT = " It's  ONE\tsmall\n\nprobe, of 12 wörds: x9 ÉTÉ-Straße! "


class DocumentEncoder:
    """Tokenizes documents and appends ``end_id``. Special token strings are treated as plain text.

    Construct it where the tokenizer file is readable, then ship it to the executors. Two
    optimizations are enabled if they leave the token IDs of a probe text unchanged: encoding each
    distinct word only once, and applying BPE merges in bulk to the leading plain letters of words.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._ids_of_word: dict[str, bytes] = {}
        self._merges = None
        with suppress(KeyError):
            self._merges = BpeMerges(json.loads(self._definition)["model"])
        if not self._passes_probe():
            self._merges = None
        self._by_word = self._passes_probe()
        del self._tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs for each text. ``texts`` must not contain nulls."""
        packed = (
            self._encode_by_word(texts)
            if self._by_word
            else map(self._ids, texts.to_pylist())
        )
        return [ids + self._end for ids in packed]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _passes_probe(self) -> bool:
        return self._encode_by_word(pa.array([_PROBE_TEXT])) == [self._ids(_PROBE_TEXT)]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(to_list_array(ids, word_lists.offsets), b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._merges is None:
            return self._look_up(words)
        parts = pc.extract_regex(words, _STEM_AND_REST)
        stems = pc.utf8_lower(
            pc.struct_field(parts, "stem").fill_null("")
        ).dictionary_encode()
        suffixes = pc.coalesce(
            pc.struct_field(parts, "rest"), words
        ).dictionary_encode()
        return pc.binary_join_element_wise(
            self._merges.encode(stems.dictionary).take(stems.indices),
            self._look_up(suffixes.dictionary).take(suffixes.indices),
            b"",
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache = self._ids_of_word
        word_list = words.to_pylist()
        cache.update({word: self._ids(word) for word in word_list if word not in cache})
        ids = pa.array([cache[word] for word in word_list], pa.binary())
        # Evict the newest entries first, since words first seen later tend to be rarer.
        while len(cache) > _WORD_CACHE_SIZE:
            cache.popitem()
        return ids
