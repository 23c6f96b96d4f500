"""Split whole texts into the word tokenizer's words and remember their ids.

The tokenizer drops white space and never looks across it, so a text's ids are
those of its space-separated chunks in order, and a chunk's are those of its
words. Most chunks and words repeat; two bounded memos spare them the work.
A full memo keeps its newer half, so that what is frequent stays known.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable

import regex

#: Chunks and words a worker remembers (about 500 bytes each).
MEMO_CHUNKS, MEMO_WORDS = 250_000, 150_000
#: Longer chunks and words are tokenized each time they occur.
MEMO_LENGTH = 64

#: Letters up to here are composed already and have one lower-case form in every Unicode version.
_plain = re.compile("[!-ɏ]*")


#: A chunk of letters with at most some ASCII marks around it, the usual case.
_single = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class TextEncoder:
    """Ids of UTF-8 texts as little-endian 32-bit integers.

    ``spec`` is the tokenizer's file content. ``encode_word`` turns one
    pre-split word, spelled in byte symbols, into its ids.
    """

    def __init__(self, spec: str, encode_word: Callable[[str], list[int]]):
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        self.encode_word = encode_word
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        rules = Tokenizer.from_str(spec)
        self.normalize = rules.normalizer.normalize_str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.symbols = dict(enumerate(byte_symbols()))
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.older_chunks: dict[bytes, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def _word(self, word: str, spelled: str | None = None) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.older_words.get(word)
            if ids is None:
                if spelled is None:
                    spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
                ids = _pack(self.encode_word(spelled))
            if len(self.words) >= MEMO_WORDS // 2:
                self.words, self.older_words = {}, self.words
            if len(word) <= MEMO_LENGTH:
                self.words[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        if single := _single.fullmatch(part.lower()):
            known = self.words.get
            return b"".join([known(w) or self._word(w) for w in single.groups() if w])
        if _plain.fullmatch(part):
            return b"".join(map(self._word, self.pattern.findall(part.lower())))
        text = self.normalize(part)
        return b"".join(self._word(text[a:b], spelled) for spelled, (a, b) in self.split(text))

    def chunk(self, chunk: bytes) -> bytes:
        """Ids of a text without white space, special tokens included."""
        ids = self.older_chunks.get(chunk)
        if ids is None:
            text = chunk.decode()
            if self.specials.search(text):
                ids = b"".join(_pack([self.added[p]]) if p in self.added else self._part(p)
                               for p in self.specials.split(text))
            else:
                ids = self._part(text)
        if len(self.chunks) >= MEMO_CHUNKS // 2:
            self.chunks, self.older_chunks = {}, self.chunks
        if len(chunk) <= MEMO_LENGTH:
            self.chunks[chunk] = ids
        return ids

    def ids(self, text: bytes | None) -> bytes:
        """Ids of one text; none for a null or blank one."""
        if not text:
            return b""
        chunks = text.split()
        found = list(map(self.chunks.get, chunks))
        if None in found:
            found = [self.chunk(c) if ids is None else ids for c, ids in zip(chunks, found)]
        return b"".join(found)
