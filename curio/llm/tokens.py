"""Token ids of many texts with one public tokenizer file."""

from __future__ import annotations

import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered before the memory starts afresh.
REMEMBERED = 400_000

#: Where letters end whose case and spelling are plain; texts beyond it go through the whole tokenizer.
LATIN = 0x250
#: The split pattern of word-level tokenizers that drop white space, which ``_MARKS`` restates for Latin text.
BY_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _class(kind: str) -> str:
    """Characters of a kind and their lower case, which may lie beyond ``LATIN``."""
    found = {y for x in map(chr, range(LATIN)) if unicodedata.category(x)[0] == kind for y in (x, x.lower()[0])}
    return "".join(sorted(found))


_LETTERS, _NUMBERS = _class("L"), _class("N")
#: Everything but letters and white space, in the pieces that the tokenizer makes of it.
_MARKS = f"'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^\\s\\v{_LETTERS}{_NUMBERS}]+"
#: What such a tokenizer reads otherwise than Python's string methods, or as one of its own marks.
_ODD = f"[\\x1c-\\x1f\\x{{130}}\\x{{{LATIN:x}}}-\\x{{10ffff}}]|<\\|"


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as they are and number the others from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [x for x in range(256) if x not in visible]
    return {x: 256 + k for k, x in enumerate(others)}


class _Words(dict):
    """Ids of lower-case pieces of text; a new one is merged when it is first asked for."""

    def __init__(self, merge, dtype: np.dtype):
        self.merge, self.code, self.letters = merge, dtype.char, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        ids = self[word] = array(self.code, [x.id for x in self.merge(spelled)]).tobytes()
        return ids


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode`` does without added tokens.

    Where the tokenizer lower-cases words and drops white space, a text's ids are those
    of its words in turn.  Then each word of a Latin text is merged once and looked up from then on.  Other
    texts, and texts for other tokenizers, go through the whole tokenizer.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I")
        steps = (json.loads(content).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = (steps[0].get("pattern") or {}).get("Regex") == BY_WORD and steps[0].get("behavior") == "Removed"
        self.words = _Words(self.tokenizer.model.tokenize, self.dtype)

    def forget(self) -> None:
        """Give back the memory of the words and texts seen.

        Spark uses a Python worker again for other jobs, which would have to do without that memory.
        """
        self.words.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as numbers of ``dtype``."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  A word that occurs in several of them is looked up once."""
        odd = (pc.match_substring_regex(pa.array(texts, pa.large_string()), _ODD).to_pylist() if self.by_word
               else [True] * len(texts))
        ids = self._by_words(["" if x else _plain(text) for text, x in zip(texts, odd, strict=True)])
        for row, whole in enumerate(odd):
            if whole:
                found = self.tokenizer.encode(texts[row], add_special_tokens=False).ids
                ids[row] = np.array(found, self.dtype).tobytes()
        return ids

    def _by_words(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        apart = pc.replace_substring_regex(pa.array(texts, pa.large_string()), _MARKS, r" \0 ")
        split = pc.ascii_split_whitespace(apart)
        words = pc.dictionary_encode(split.flatten())
        known = [self.words[x] if x else b"" for x in words.dictionary.to_numpy(zero_copy_only=False)]  # blanks at an end leave an empty word
        size = np.array([len(x) for x in known], np.int64) // self.dtype.itemsize
        word = words.indices.to_numpy()
        count = size[word]
        after = np.cumsum(count)
        at = np.repeat((np.cumsum(size) - size)[word] - after + count, count) + np.arange(count.sum())
        ids = np.frombuffer(b"".join(known), self.dtype)[at].tobytes()
        cuts = (np.append(0, after)[split.offsets.to_numpy()] * self.dtype.itemsize).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _plain(text: str) -> str:
    """A Latin text in lower case, with ASCII white space only."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).lower().replace("\x85", " ").replace("\xa0", " ")


_encoders: dict[int, Encoder] = {}


def encoder(content: str) -> Encoder:
    """The encoder of a tokenizer file's content, kept for the life of the Python worker."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = Encoder(content)
    return _encoders[key]
