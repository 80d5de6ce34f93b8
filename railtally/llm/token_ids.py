"""Token ids of texts, by a file of the ``tokenizers`` library, for use inside tasks."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from railtally.llm.tasks import chunk_by_size

_CHUNK_BYTES = 1 << 23
_WORDS_PER_CALL = 1 << 9
_MAX_CACHE_BYTES = 1 << 24

# The last but one byte of each white space character beyond ASCII, in UTF-8.
_MULTIBYTE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def encode_texts(texts: Iterable[bytes], tokenizer_file: str) -> Iterator[np.ndarray]:
    """The ids of each UTF-8 text, without added special tokens."""
    encoder = _load_encoder(tokenizer_file)
    for portion in chunk_by_size(texts, _CHUNK_BYTES):
        yield from encoder.encode(portion)


class _CachingEncoder:
    """A tokenizer that remembers the ids of a bounded number of words.

    A byte-level BPE never merges across the space that follows a word, so a text's ids are those
    of its words in a row. Most words recur, and looking them up is many times faster than merging
    them again. Any other kind of tokenizer is given whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_words = _is_plain_byte_level(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self._by_words:
            return [self._ids(text) for text in texts]
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, text_ends = _split_words(texts)
        n_known = len(self._words)
        numbered = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        learnt = self._learn(numbered.dictionary[n_known:])
        self._words = numbered.dictionary
        self._word_ids = pa.concat_arrays([self._word_ids, learnt])
        found = self._word_ids.take(numbered.indices[n_known:])
        return np.split(
            found.values.to_numpy(), found.offsets.to_numpy()[text_ends[:-1]]
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Each word's ids. The tokens' lengths in bytes tell which word they belong to."""
        bounds = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        everything = pa.LargeListArray.from_arrays([0, len(words)], words)
        data = pc.binary_join(everything, pa.scalar(b"", words.type))[0].as_py()
        # Words go to the tokenizer in one string wherever it is sure to part them again.
        is_apart = ~_safe_split_mask(data)[bounds]
        is_apart[::_WORDS_PER_CALL] = True
        strings = (
            data[start:stop] for start, stop in pairwise(bounds[is_apart].tolist())
        )
        ids = np.concatenate([self._ids(b""), *map(self._ids, strings)])
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds, side="right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> _CachingEncoder:
    return _CachingEncoder(Tokenizer.from_file(tokenizer_file))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())
        and all(
            added.content.isascii()
            and not (" " in added.content or added.lstrip or added.rstrip)
            for added in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All the texts' words, and how many there are up to the end of each text."""
    data = b"".join(texts)
    text_ends = np.cumsum([len(text) for text in texts])
    is_cut = _safe_split_mask(data)
    is_cut[0] = is_cut[text_ends] = True
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
    return words, np.searchsorted(cuts, text_ends)


def _safe_split_mask(data: bytes) -> np.ndarray:
    """For every position, whether a space begins there that surely follows no white space."""
    codes = np.frombuffer(data, np.uint8)
    is_cut = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((codes[2:] == ord(" ")) & (codes[1:-1] > ord(" "))) + 2
    is_cut[spaces] = (codes[spaces - 1] < 0x80) | ~np.isin(
        codes[spaces - 2], _MULTIBYTE_WHITESPACE_BYTES
    )
    return is_cut
