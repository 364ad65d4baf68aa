"""Encode texts as token ids inside Spark tasks, using a pretrained tokenizer."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([!#$%&*,.:;?]*)")
# Inputs that detect whether a tokenizer is sensitive to whitespace or neighbouring characters.
_PROBE_TEXTS = (
    "One  two,\tthree's\r\n4 5\x0bsix\x0c(7) ",
    f" a\n\nb ! ? cafe \u0301x {_LATIN_LETTERS}!#$%&*,.:;?",
)
_MAX_CACHE_BYTES = 64 << 20
_TEXTS_PER_CALL = 256


class TextEncoder:
    """Encodes texts as token ids packed into bytes, using the narrowest unsigned type that fits.

    A tokenizer that discards whitespace encodes each word independently. In that case words are encoded once and
    cached, which is several times faster and produces the same ids.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.type_code = (
            "H" if max(eos_id, *self._tokenizer.get_vocab().values()) <= 0xFFFF else "I"
        )
        self._end = array(self.type_code, [eos_id]).tobytes()
        self._as_model_sees = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        self._known_words = self._known_ids = pa.array([], pa.binary())
        added_token_probes = [
            token.content * 2
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [probe.encode() for probe in (*_PROBE_TEXTS, *added_token_probes)]
        self._by_words = self._encode_by_words(probes) == self._encode(probes)

    def documents(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, followed by the end-of-document id."""
        encoded = (
            self._encode_by_words(texts)
            if texts and self._by_words
            else self._encode(texts)
        )
        return [ids + self._end for ids in encoded]

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        words_by_text = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = words_by_text.flatten().view(pa.binary()).dictionary_encode()
        # Build the hash table on the batch's distinct words, which is much faster than building it on the larger cache.
        batch_indices = pc.index_in(self._known_words, words.dictionary)
        cached_ids = self._known_ids.take(
            pc.inverse_permutation(batch_indices, max_index=len(words.dictionary) - 1)
        )
        new_words = words.dictionary.filter(cached_ids.is_null())
        new_ids = pa.array(
            self._encode_new_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        # Frequent words appear early, so a full cache needs no eviction.
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        encoded_words = pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), new_ids
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words_by_text.offsets, encoded_words), b""
        ).to_pylist()

    def _encode_new_words(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words. Plain words bypass the normalizer and pre-tokenizer, which dominate the run time."""
        tokenize = self._tokenizer.model.tokenize
        encode = lru_cache(lambda text: self._encode([text])[0])

        def encode_word(word: bytes) -> bytes:
            match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
            if not match:
                return encode(word)
            ids = array(
                self.type_code,
                [
                    token.id
                    for token in tokenize(match[1].translate(self._as_model_sees))
                ],
            )
            return ids.tobytes() + encode(match[2].encode())

        return list(map(encode_word, words))

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        return [
            array(self.type_code, encoding.ids).tobytes()
            for batch in batched(
                (text.decode(errors="replace") for text in texts), _TEXTS_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
