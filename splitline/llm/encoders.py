"""Batch-encode texts to token ids using a ``tokenizers`` definition."""

import json
import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1 << 21
WORD_CACHE_BYTES = 32 << 20

# Tokenizer components known to drop whitespace, split letters from punctuation, and need no context beyond a word.
_WORDWISE_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
# Latin, Greek and Cyrillic letters. No pair of them composes into one character under Unicode normalization.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = '.,;:!?")*#$%&'


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        ids, offsets = array("I"), array("q", [0])
        for text in texts.to_pylist():
            ids.extend(self._ids_of(text))
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _ids_of(self, text: str) -> list[int]:
        return _encode_with_tokenizer(self._tokenizer, text)


class CachingWordEncoder(TextEncoder):
    """Encoder with an LRU word cache. Produces the same ids as `TextEncoder` for tokenizers that drop whitespace.

    The library spends most of its time per word on normalization and pre-tokenization. A word made of letters and
    optional trailing punctuation skips both: it is translated with a per-letter table and passed to the model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.large_string())
        self._ids = super().encode(self._words)
        self._spellings = {
            ord(letter): spelling
            for letter in _LETTERS
            if (spelling := self._spelling(letter))
        }
        self._plain_word = re.compile(
            f"([{''.join(map(chr, self._spellings))}]+)([{re.escape(_PUNCTUATION)}]*)"
        )
        self._ids_of_punctuation = lru_cache(1024)(
            partial(_encode_with_tokenizer, self._tokenizer)
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._bring_to_front(dict_encoded.dictionary)
        ids_per_word = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        self._forget_oldest()
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _ids_of(self, text: str) -> list[int]:
        if not (match := self._plain_word.fullmatch(text)):
            return super()._ids_of(text)
        tokens = self._tokenizer.model.tokenize(match[1].translate(self._spellings))
        return [token.id for token in tokens] + self._ids_of_punctuation(match[2])

    def _spelling(self, letter: str) -> str | None:
        """Return a letter's normalized, pre-tokenized form, or None if its normalized form is not alphabetic."""
        normalizer = self._tokenizer.normalizer
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        return (
            self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]
            if normalized.isalpha()
            else None
        )

    def _bring_to_front(self, distinct_words: pa.Array) -> np.ndarray:
        """Move the words to the front of the cache, encoding any misses, and return their cache indices."""
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        is_new = np.ones(len(distinct_words), bool)
        is_new[match_indices[match_indices >= 0]] = False
        new_words = distinct_words.filter(is_new)
        by_recency = np.argsort(match_indices < 0, kind="stable")
        new_ids = super().encode(new_words)
        self._words, self._ids = (
            pa.concat_arrays([new_words, self._words.take(by_recency)]),
            pa.concat_arrays([new_ids, self._ids.take(by_recency)]),
        )
        return np.argsort(
            np.concatenate([np.flatnonzero(is_new), match_indices[match_indices >= 0]])
        )

    def _forget_oldest(self) -> None:
        cumulative_bytes = np.cumsum(
            pc.binary_length(self._words[:REMEMBERED_WORDS]).to_numpy()
        )
        n_retained = int(np.searchsorted(cumulative_bytes, WORD_CACHE_BYTES))
        self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]


def create_encoder(definition: str) -> TextEncoder:
    return (
        CachingWordEncoder(definition)
        if _supports_word_caching(json.loads(definition))
        else TextEncoder(definition)
    )


def get_max_token_id(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values())


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _supports_word_caching(parts: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            parts[component].get(sequence_key, [parts[component]])
            if parts.get(component)
            else []
        )

    def is_cache_safe(token: dict) -> bool:
        return token["content"].split() == [token["content"]] and bool(
            token["content"].strip(_LETTERS + _PUNCTUATION)
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and pre_tokenizers[0] in _WORDWISE_PRE_TOKENIZERS
        and all(
            step.items() >= _BYTE_LEVEL_PRE_TOKENIZER.items()
            for step in pre_tokenizers[1:]
        )
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_cache_safe, parts.get("added_tokens", ())))
        and not parts["model"].get("dropout")
    )
