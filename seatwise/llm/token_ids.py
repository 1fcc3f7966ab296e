"""Token ids of whole texts from a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

#: Words whose ids a task remembers, about 150 MB; rarer words are encoded again when they return.
REMEMBERED_WORDS = 600_000
#: Words encoded in one call.
BLOCK = 4096


class WordEncoder:
    """Ids as little-endian 32-bit bytes.

    For tokenizers that fold case, drop white space and part letters from marks, a text's ids are those of its blank-separated parts in
    order, so that frequent parts are looked up instead of encoded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*parts) - self.known.keys())
        fresh = {"": b""}
        for at in range(0, len(new), BLOCK):
            fresh |= self._encoded(new[at : at + BLOCK])
        known = self.known
        if len(known) + len(fresh) <= REMEMBERED_WORDS:
            known.update(fresh)
            return [b"".join(map(known.__getitem__, p)) for p in parts]
        # A known word can have no ids (a lone carriage return), so only None means unknown.
        return [b"".join([ids if (ids := known.get(word)) is not None else fresh[word] for word in p]) for p in parts]

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word.

        Words of letters only, and those with one mark behind, go through the tokenizer as one text. It
        comes apart where tokens end a word: once for the letters and once for the mark.
        """
        plain = [w for w in words if w.isalpha()]
        marked = [w for w in words if w[-1] in ",.!?" and w[:-1].isalpha()]
        found = {}
        if plain or marked:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain + marked)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            if len(ends) == len(plain) + 2 * len(marked):
                ends = np.concatenate([ends[: len(plain)], ends[len(plain) + 1 :: 2]]).tolist()
                data = ids.tobytes()
                found = {word: data[a:b] for word, a, b in zip(plain + marked, [0, *ends[:-1]], ends, strict=True)}
        rest = [w for w in words if w not in found]
        encodings = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        return found | {word: np.array(e.ids, "<u4").tobytes() for word, e in zip(rest, encodings, strict=True)}


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process: later tasks find the words that earlier ones met."""
    return WordEncoder(path)
