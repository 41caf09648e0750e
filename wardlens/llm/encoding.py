"""Encode text as packed token ids with the ``tokenizers`` library, caching the ids of each word."""

import re
import struct
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# When the word cache reaches this size (about 100 MB), a worker evicts the newest quarter.
MAX_REMEMBERED_WORDS = 650_000
_MAX_CACHE_ENTRIES = 50_000
_MAX_CACHED_PART_BYTES = 64

# A space followed by non-whitespace. Lead bytes of Unicode whitespace characters are excluded.
_WORD_START = re.compile(rb" (?=[^\x00-\x20\xc2\xe1-\xe3])")
# Any other space. Most texts have none, and can be split at every space, which is faster.
_STANDALONE_SPACE = re.compile(rb" (?![^\x00-\x20\xc2\xe1-\xe3])")
# Token boundaries within a word: at punctuation after a letter or digit, and at a newline.
_PART_START = re.compile(r"(?<=[^\W_])(?=[!-/:-@])|(?<=.)(?=\n\w)", re.DOTALL)
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def bytes_per_token_id(tokenizer_json: str, eos_token_id: int) -> int:
    """Return the token id width in bytes: 2 if every id fits in 16 bits, otherwise 4."""
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    return 2 if max_token_id < 2**16 else 4


class Encoder:
    """Produces the ids of ``Tokenizer.encode`` as little-endian bytes, adding no special tokens.

    A plain byte-level tokenizer always starts a token at the space before a word, so words can be
    encoded independently and cached. Other tokenizers fall back to encoding the full text.
    """

    def __init__(
        self, tokenizer_json: str, bytes_per_id: int, parse_special_tokens: bool
    ):
        self._code = {2: "H", 4: "I"}[bytes_per_id]
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not parse_special_tokens
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(self._splitter, ByteLevel)
            and self._splitter.use_regex
            and not self._splitter.add_prefix_space
        )
        self._words = defaultdict(bytearray)
        self._remembered_part = lru_cache(_MAX_CACHE_ENTRIES)(self._encode_part)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of texts.

        All words are looked up before any cache miss is encoded. Interleaving the two steps would
        repeatedly evict the tokenizer's tables from the CPU cache.
        """
        if len(self._words) >= MAX_REMEMBERED_WORDS:
            # Frequent words are cached early, so the newest entries are the least likely to recur.
            while len(self._words) > MAX_REMEMBERED_WORDS * 3 // 4:
                self._words.popitem()
        n_cached = len(self._words)
        try:
            ids_per_text = list(map(self._look_up, texts))
            for word, ids in list(
                islice(reversed(self._words.items()), len(self._words) - n_cached)
            ):
                ids += self._encode_word(word)
                if len(word) > _MAX_CACHED_PART_BYTES:
                    del self._words[word]
        except BaseException:
            self._words.clear()
            raise
        return list(map(b"".join, ids_per_text))

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _look_up(self, text: bytes) -> list[bytes | bytearray]:
        """Return each word's packed ids. Cache misses get an empty buffer to be filled later."""
        if not self._by_word or any(token in text for token in self._added):
            decoded = text.decode(errors="replace")
            return [
                self.pack(self._tokenizer.encode(decoded, add_special_tokens=False).ids)
            ]
        words = iter(
            _WORD_START.split(text)
            if _STANDALONE_SPACE.search(text)
            else text.split(b" ")
        )
        first_word_ids = self._encode_part(next(words).decode(errors="replace"))
        return [first_word_ids, *map(self._words.__getitem__, words)]

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word with a leading space prepended."""
        text = word.decode("utf-8", "replace")
        if text.isalpha():
            return self._encode_letters(b" " + word)
        if len(word) > _MAX_CACHED_PART_BYTES:
            return self._encode_part(" " + text)
        head, *rest = _PART_START.split(" " + text)
        # The part before the punctuation is usually already cached as a standalone word.
        ids = self._words.get(head[1:].encode()) or self._remembered_part(head)
        return b"".join([ids, *map(self._remembered_part, rest)])

    def _encode_part(self, text: str) -> bytes:
        if text.removeprefix(" ").isalpha():
            return self._encode_letters(text.encode())
        pieces = self._splitter.pre_tokenize_str(text)
        return self.pack(
            [token.id for piece, _ in pieces for token in self._model.tokenize(piece)]
        )

    def _encode_letters(self, piece: bytes) -> bytes:
        """Encode alphabetic text with an optional leading space, skipping pre-tokenization."""
        tokens = self._model.tokenize(
            charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0]
        )
        return self.pack([token.id for token in tokens])
