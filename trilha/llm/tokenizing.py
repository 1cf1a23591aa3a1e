"""Token ids of whole texts, with a memory for the words a worker has met.

A byte-level tokenizer cuts a text into pieces before it merges bytes, and never
across a space that follows a visible character. So a text can be encoded word by
word (each with the space before it), and a word that was met before need not be
encoded again. The pieces of most new words are plain to see, so they go to the merges
directly, without the tokenizer's own cutting, which takes most of its time. Texts in
which an added token of the tokenizer is written out are encoded whole.
"""

from __future__ import annotations

import json
import re
import sys
import types
from collections.abc import Callable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Words and pieces remembered by a worker process; about 100 MB. When full, it starts anew.
REMEMBERED = 800_000
#: A space inside or at the end of a run of white space: cutting there could change the pieces.
UNSAFE_SPACE = re.compile(r" (?<=\s )(?!\S)")
#: Words of Latin letters, digits, ASCII punctuation and line breaks, and the pieces that the tokenizer cuts them into.
LETTERS, MARKS = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F", r"!-/:-@\[-`{-~"
PLAIN_WORD = re.compile(rf" ?[{LETTERS}0-9{MARKS}\n]+")
#: Texts of these and spaces are cut into pieces at once.
PLAIN_TEXT = re.compile(rf"[{LETTERS}0-9{MARKS}\n ]*")
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|\s+(?!\S)|\s+")
#: Byte-level vocabularies write a byte as the character of its number if that is visible, else as one from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = np.zeros(256, "<u2")
BYTE_CHARACTERS[VISIBLE] = VISIBLE
BYTE_CHARACTERS[BYTE_CHARACTERS == 0] = np.arange(256, 512 - len(VISIBLE))
#: Texts with it are encoded whole, as the cut is marked by this character.
CUT = "\0"


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker process, which Spark reuses for later tasks."""
    return vars(sys.modules.setdefault("_trilha_worker_state", types.ModuleType("_trilha_worker_state")))


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, as the tokenizer does if it is to add no special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(definition)["model"]
        self.merges = BPE(model["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]],
                          cache_capacity=0, ignore_merges=model.get("ignore_merges", False))
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _fresh(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _merge(self, pieces: list[str]) -> None:
        """Remembers the ids of texts that the tokenizer would not cut."""
        data = np.frombuffer(CUT.join(pieces).encode(), np.uint8)
        written = BYTE_CHARACTERS[data].tobytes().decode("utf-16-le").split(chr(BYTE_CHARACTERS[0]))
        ids, ends = [], []
        for piece in written:
            ids += [token.id for token in self.merges.tokenize(piece)]
            ends.append(4 * len(ids))
        packed = np.array(ids, "<u4").tobytes()
        self.pieces.update(zip(pieces, [packed[a:b] for a, b in zip([0, *ends], ends)]))

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of each word, a space before it included."""
        plain, other, pieces, ends = [], [], [], []
        for word in words:
            if PLAIN_WORD.fullmatch(word):
                plain.append(word)
                pieces += PIECE.findall(word)
                ends.append(len(pieces))
            else:
                other.append(word)
        self._merge(list(set(pieces).difference(self.pieces)))
        parts = list(map(self.pieces.__getitem__, pieces))
        self.known.update(zip(plain, [b"".join(parts[a:b]) for a, b in zip([0, *ends], ends)]))
        self.known.update(zip(other, self._fresh(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the new pieces and words of all of them are encoded together."""
        if len(self.known) + len(self.pieces) > REMEMBERED:
            self.known.clear()
            self.pieces.clear()
        plain = [PIECE.findall(t) if PLAIN_TEXT.fullmatch(t) and not any(a in t for a in self.added) else None for t in texts]
        self._merge(list(set().union(*filter(None, plain)).difference(self.pieces)))
        other = iter(self._by_word([t for t, p in zip(texts, plain) if p is None]))
        return [next(other) if p is None else b"".join(map(self.pieces.__getitem__, p)) for p in plain]

    def _by_word(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that hold other characters, of which only some words can be cut here."""
        cut = [None if CUT in t or UNSAFE_SPACE.search(t) or any(a in t for a in self.added) else t.replace(" ", CUT + " ").split(CUT) for t in texts]
        self._learn(list(set(chain.from_iterable(filter(None, cut))).difference(self.known)))
        whole = iter(self._fresh([t for t, c in zip(texts, cut) if c is None]))
        return [next(whole) if c is None else b"".join(map(self.known.__getitem__, c)) for c in cut]


def word_encoder(tokenizer_file: str) -> Callable[[], WordEncoder]:
    """A function for workers that gives the encoder for a byte-level ``tokenizers`` file.

    The file is read here, on the driver, and travels with the tasks. Each worker
    process builds the encoder once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    pre = tokenizer.pre_tokenizer
    if type(pre).__name__ != "ByteLevel" or pre.add_prefix_space or tokenizer.normalizer is not None:
        raise ValueError("texts can be encoded by words only with a byte-level tokenizer that adds no space")

    def get() -> WordEncoder:
        state = worker_state()
        if state.get("definition") != definition:
            state["definition"], state["encoder"] = definition, WordEncoder(definition)
        return state["encoder"]

    return get
