"""Per-word caching for word-based tokenizers from the ``tokenizers`` library.

These tokenizers give a word the same token ids regardless of context. Texts are split into words
with vectorized operations, and the library is called only for words missing from the worker's
cache. This is about ten times as fast as encoding whole texts and produces the same ids.
"""

from __future__ import annotations

import os
from array import array
from functools import cached_property
from itertools import compress, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rigbooks.llm.batches import to_binary_array, flatten_binary_array

_MAX_CACHED_WORDS = 1 << 20
_MAX_WORD_LENGTH = 64
_WORDS_PER_CALL = 128
_ID_BYTES = 4
_PROBE_TEXT = "The quick, Brown  fox.\nIt's 42 (or\tso); Über-all.\r\n"

_OTHER, _SPACE, _STOP, _SMALL, _CAPITAL, _WIDE = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _SMALL
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[0x80:] = _WIDE


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(directory, filename)


def _split_words(texts: pa.Array, fold_case: bool) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, and before punctuation that follows a lowercase letter.

    Returns all words and the offset of each text's first word.
    """
    data, offsets = flatten_binary_array(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (byte_classes[:-1] == _SPACE) | (
        byte_classes[1:] == _STOP
    ) & (byte_classes[:-1] == _SMALL)
    is_word_start[offsets] = True
    if fold_case:
        # Skip capitals that may precede a combining accent, as lowercasing could alter composition.
        uppercase_indices = np.flatnonzero(byte_classes[:-1] == _CAPITAL)
        data = data.copy()
        data[uppercase_indices[byte_classes[uppercase_indices + 1] != _WIDE]] += ord(
            "a"
        ) - ord("A")
    in_word = byte_classes != _SPACE
    word_bytes = data[in_word]
    is_word_start = is_word_start[:-1] & in_word
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


class WordTokenizer:
    """Caching wrapper for a tokenizer that drops whitespace and splits letters from punctuation.

    Special token strings are encoded as ordinary text to prevent special token injection.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known: dict[bytes, bytes] = {}
        probe_ids, lowercase_ids = self._encode_apart(
            [_PROBE_TEXT, _PROBE_TEXT.lower()]
        )
        self._folds_case = probe_ids == lowercase_ids
        if self.encode(pa.array([_PROBE_TEXT], pa.binary()))[0].tobytes() != probe_ids:
            raise ValueError(
                f"The ids of {path} depend on a word's neighbours or on white space."
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens with the model's end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as a single text, which halves the cost.

        Falls back to encoding them separately if the word boundaries cannot be recovered.
        """
        (ids,) = self._encode_apart([" ".join(words)])
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 1
        ) * _ID_BYTES
        if len(end_offsets) != len(words):
            return self._encode_apart(words)
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode(errors="replace") for word in words]
        for is_alpha, encode in (
            (True, self._encode_together),
            (False, self._encode_apart),
        ):
            mask = [text.isalpha() == is_alpha for text in texts]
            keys = list(compress(words, mask))
            selected_texts = list(compress(texts, mask))
            for start in range(0, len(keys), _WORDS_PER_CALL):
                chunk = slice(start, start + _WORDS_PER_CALL)
                self._known.update(zip(keys[chunk], encode(selected_texts[chunk])))

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        ids = list(map(self._known.get, words))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        self._learn([words[index] for index in cache_misses])
        for index in cache_misses:
            word = words[index]
            ids[index] = (
                self._known[word]
                if len(word) < _MAX_WORD_LENGTH
                else self._known.pop(word)
            )
        return pa.array(ids, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token ids and the text offsets."""
        words, text_offsets = _split_words(texts, self._folds_case)
        encoded = words.dictionary_encode()
        data, offsets = flatten_binary_array(
            self._ids_of(encoded.dictionary.to_pylist()).take(encoded.indices)
        )
        return data.view(np.uint32), offsets[text_offsets] // _ID_BYTES
