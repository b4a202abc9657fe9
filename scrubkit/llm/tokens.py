"""Token ids of whole texts, from the vocabulary files of public tokenizers.

A byte-level tokenizer never merges across the start of a word that follows a
single space.  Texts are therefore cut there, and each distinct piece is
encoded by the tokenizer once per worker; the ids equal those of the whole text.
Texts that spell one of the vocabulary's added tokens go to the tokenizer whole,
as such a token also decides how the text beside it is cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

# A piece is a word with the one space before it, or white space up to that space.  Plain letters before a space,
# full stop or comma are a piece of their own, so that a word is the same piece wherever it stands in a sentence.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PIECES = re.compile(f" ?[{_LETTERS}]+(?=[ .,\n])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_KEPT_PIECES = 1_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as packed little-endian token ids and remembers the pieces it has seen."""

    _by_path: dict[str, Encoder] = {}

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The encoder of this process for ``path``."""
        return cls._by_path.get(path) or cls._by_path.setdefault(path, cls(path))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of every text; a null text has none."""
        texts = list(texts)
        code = self.dtype.char
        whole = {i: array(code, self.tokenizer.encode(t, add_special_tokens=False).ids).tobytes()
                 for i, t in enumerate(texts) if t and any(token in t for token in self.added)}
        pieces = [[] if i in whole else _PIECES.findall(t or "") for i, t in enumerate(texts)]
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
        new = list(set().union(*pieces) - self.known.keys())
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = array(code, found.ids).tobytes()
        return [whole[i] if i in whole else b"".join(map(self.known.__getitem__, p)) for i, p in enumerate(pieces)]
