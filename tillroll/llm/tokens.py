"""Token ids of whole texts, with the ids of repeated words remembered.

Most of a tokenizer's time goes into splitting and merging words that it has
met before.  ``WordCoder`` cuts a text where the tokenizer itself always
cuts, keeps the ids of the pieces it has seen, and asks the tokenizer only
for new ones.  The ids are those of encoding each text in one go.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import types
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers' patterns see it (Unicode White_Space).
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Byte-level vocabularies keep white space; a word takes the space before it.
SPACE_LEADS = "space_leads"
#: Vocabularies with word ends drop white space.
SPACE_DROPS = "space_drops"

#: Id appended to every document.
END_ID = 2

BYTES_PER_ID = 4

#: A word of Latin letters and the marks after it (no apostrophe).  The tokenizers' patterns always part the two and
#: never the letters, so such a word can go straight to the merging of letters, which takes a third of the time.
PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-^`{-~]*)").fullmatch


def byte_letters() -> dict[int, str]:
    """How vocabularies write the UTF-8 bytes of Latin characters: visible bytes as themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letter = {b: chr(b) for b in visible} | {b: chr(0x100 + n) for n, b in enumerate(sorted({*range(0x100)} - {*visible}))}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0x100)}


LETTERS = byte_letters()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``spaces`` says how the vocabulary treats white space (``SPACE_LEADS`` or
    ``SPACE_DROPS``).  About ``remember`` bytes of pieces are kept; beyond
    that the newer half is forgotten, as frequent words are met early.
    Special tokens in a text count as ordinary text.
    """

    def __init__(self, path: str, spaces: str, remember: int = 110_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remember = remember
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0
        if spaces == SPACE_LEADS:
            self.cut = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+").findall
            self.divider = "\n"
        else:
            self.cut = lambda text: text.replace("\n", " ").split(" ")
            self.divider = " \x01 "
        self.lower = spaces == SPACE_DROPS
        self.divider_id = self._encode([self.divider])[0]
        if len(self.divider_id) != BYTES_PER_ID:
            raise ValueError("the divider is not a single token of this vocabulary")

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of new pieces."""
        plain, mixed = [], set()
        for piece in pieces:
            if match := PLAIN(piece):
                plain.append((piece, *match.groups()))
                mixed.add(match[2])
            else:
                mixed.add(piece)
        self._learn_mixed(mixed.difference(self.known))
        merge = self.tokenizer.model.tokenize
        for piece, word, marks in plain:
            if (ids := self.known.get(word)) is None:
                merged = merge((word.lower() if self.lower else word).translate(LETTERS))
                ids = self.known[word] = struct.pack(f"<{len(merged)}I", *[token.id for token in merged])
            if marks:
                self.known[piece] = ids + self.known[marks]
        self.size += sum(map(len, pieces)) + 200 * len(pieces)

    def _learn_mixed(self, pieces: set[str]) -> None:
        """Add the ids of pieces of any kind: many in one call, divided by a token that none of them holds."""
        mark = self.divider.strip(" ")
        alone = [p for p in pieces if mark in p or p.isspace()]
        joined = list(pieces.difference(alone))
        self.known.update(zip(alone, self._encode(alone)))
        divider = int.from_bytes(self.divider_id, "little")
        for k in range(0, len(joined), 4096):
            part = joined[k : k + 4096]
            raw = self._encode([self.divider.join(part)])[0]
            ids = np.frombuffer(raw, dtype="<u4")
            ends = [*(np.flatnonzero(ids == divider) * BYTES_PER_ID).tolist(), len(raw)]
            start = 0
            for piece, end in zip(part, ends, strict=True):
                self.known[piece] = raw[start:end]
                start = end + BYTES_PER_ID

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        cut = [self.cut(t) if t else () for t in texts]
        self._learn(set().union(*cut).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        if self.size > self.remember:
            self.known = dict(islice(self.known.items(), len(self.known) // 2))
            self.size //= 2
        return ids


def worker_coder(path: str, spaces: str) -> WordCoder:
    """The Python worker's coder for ``path``; it stays for the worker's later tasks, so those start with known words."""
    kept = sys.modules.setdefault("_tillroll_word_coders", types.ModuleType("_tillroll_word_coders"))
    if path not in vars(kept):
        setattr(kept, path, WordCoder(path, spaces))
    return getattr(kept, path)


def text_batches(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into row ranges of about ``size`` bytes of text, so that many long texts never pile up."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype="int64") // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
