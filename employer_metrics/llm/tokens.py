"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import os
import re
import struct

from tokenizers import Tokenizer, pre_tokenizers

END_ID = 1
#: Words that a worker remembers, about 150 bytes each; beyond that it starts afresh.
REMEMBERED_WORDS = 600_000

# A comma or full stop after anything but a letter, digit or blank belongs to
# a run of punctuation, which is one unit for the tokenizer.
_PUNCTUATION_RUN = re.compile("[^A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff0-9 \n][,.]")
_LATIN_WORD = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
# Python splits at these separators, the tokenizer does not.
_NOT_BLANK = re.compile("[\x1c-\x1f]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The tokenizer definition ``name`` from ``folder`` (default: $TOKENIZER_DIR) as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Encodes texts as little-endian 32-bit ids.

    For tokenizers that drop white space and never join characters across it,
    a text's ids are those of its words in order. So every distinct word is
    encoded once and then looked up.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        step = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {}
        for code in range(0x80, 0x100):
            char = chr(code)
            self.byte_names.update(zip(char.encode(), step.pre_tokenize_str(char)[0][0]))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        lower = word.lower()
        if _LATIN_WORD.fullmatch(lower):
            named = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.byte_names)
            ids = [token.id for token in self.tokenizer.model.tokenize(named)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes, four each; none for a missing text."""
        if not text:
            return b""
        if _NOT_BLANK.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if not _PUNCTUATION_RUN.search(text):
            text = text.replace(",", " ,").replace(".", " .")
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition."""
    return WordEncoder(definition)


def with_end(ids: bytes) -> bytes:
    """Ids followed by the id that ends a document."""
    return ids + struct.pack("<I", END_ID)
