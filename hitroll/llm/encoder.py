"""Subword ids of whole texts by a byte-level BPE definition of the ``tokenizers`` library.

The byte-level split never lets a token reach from a visible character into the
white space after it. A text may therefore be cut before any space that follows a
visible character, and the parts encoded alone. Words repeat, so each worker asks
the tokenizer for a word once and joins the remembered ids, which gives the same
ids as encoding the whole text at several times the speed, and in bounded memory
for a text of any length.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
#: Words remembered by a worker before it starts afresh (about 220 MB).
KNOWN_WORDS = 1_000_000
#: Words sent to the tokenizer in one string.
JOINED_WORDS = 100
#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"


def default_tokenizer() -> str:
    """The tokenizer file named by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def definition(path: str | None = None) -> str:
    """The tokenizer file's text, read where the job is planned, so that workers need no file."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def _splits_at_spaces(spec: dict) -> bool:
    pre = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
    )


def _words(parts: list[str]) -> tuple[list[str], str | None]:
    """Join parts so that each ends in a visible character; the white space left at the end comes second."""
    out, held = [], None
    for part in parts:
        part = part if held is None else f"{held} {part}"
        if part and not part[-1].isspace():
            out.append(part)
            held = None
        else:
            held = part
    return out, held


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; strings of special tokens count as ordinary text."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.by_word = _splits_at_spaces(json.loads(spec))
        self.known: dict[str, bytes] = {}
        # Only the first token of a word starts with the space before it.
        vocabulary = self.tokenizer.get_vocab() if self.by_word else {}
        self.starts_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._ids(texts)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word with a space before it."""
        plain = [w for w in words if " " not in w and not w[0].isspace()]
        for i in range(0, len(plain), JOINED_WORDS):
            some = plain[i : i + JOINED_WORDS]
            ids = np.array(self._ids([" " + " ".join(some)])[0], "<u4")
            raw = ids.tobytes()
            cuts = [*(4 * np.flatnonzero(self.starts_word[ids])).tolist(), len(raw)]
            self.known.update(zip(some, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
        if len(plain) < len(words):
            odd = [w for w in words if " " in w or w[0].isspace()]
            self.known.update(zip(odd, self._alone([f" {w}" for w in odd])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty text."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._alone(texts)
        parts = [t.split(" ") for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = set(chain.from_iterable(parts)).difference(self.known)
        loose = {w for w in new if not w or w[-1].isspace()}
        ends: dict[int, str] = {}
        if loose:
            new -= loose
            for i, words in enumerate(parts):
                if not loose.isdisjoint(words):
                    parts[i], end = _words(words)
                    if end is not None:
                        ends[i] = f" {end}" if parts[i] else end
                    new.update(w for w in parts[i] if w not in self.known)
        self._learn(list(new))
        first = self._alone([words[0] if words else "" for words in parts])
        last = dict(zip(ends, self._alone(list(ends.values()))))
        get = self.known.__getitem__
        return [
            b"".join((head, *map(get, words[1:]), last.get(i, b"")))
            for i, (head, words) in enumerate(zip(first, parts))
        ]


_ENCODERS: dict[int, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """This worker's encoder for a tokenizer definition; it outlives a task, and so do the words it knows."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(spec)
    return _ENCODERS[key]
