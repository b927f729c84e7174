"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Byte-pair tokenizers split a text into pieces before they merge anything, so
a text's ids are its pieces' ids in order.  Words repeat far more often than
texts, and a dictionary look-up costs a fraction of encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_SPACE = r"\t-\r \x85\xa0  -     　"
SPACED_PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
BARE_PIECES = re.compile(r"[^\x20\x09-\x0D]+")
#: Pieces kept before the dictionary starts anew, and the longest one kept.
HELD_PIECES, LONGEST_HELD = 250_000, 60
#: New pieces encoded in one call.
TOGETHER = 500
#: Tokenizer and known pieces by file; a worker process keeps them from task to task.
_OPEN: dict[str, tuple] = {}


class PieceEncoder:
    """Encodes texts with the tokenizer in a `tokenizers` JSON file; usable in any task after pickling.

    New pieces are encoded together, and each id goes to the piece in which
    it begins.  ``gap`` keeps a piece that has no space of its own apart from
    the one before.
    """

    def __init__(self, path: str, pieces: re.Pattern, gap: str):
        self.path, self.pieces, self.gap = path, pieces, gap

    def _open(self) -> tuple:
        if self.path not in _OPEN:
            from tokenizers import Tokenizer

            _OPEN[self.path] = (Tokenizer.from_file(self.path), {})
        return _OPEN[self.path]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._open()[0].encode(text, add_special_tokens=False).ids, "<u4")

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        out = {p: self._ids(p).tobytes() for p in pieces if p.isspace()}
        joined = [p for p in pieces if p not in out] if out else pieces
        for i in range(0, len(joined), TOGETHER):
            some = joined[i : i + TOGETHER]
            apart = [p if p[0] == " " else self.gap + p for p in some]
            coded = self._open()[0].encode("".join(apart), add_special_tokens=False)
            ends = np.cumsum([len(p) for p in apart])
            begins = np.fromiter((at for at, _ in coded.offsets), np.int64, len(coded.ids))
            piece = np.searchsorted(ends, begins, "right")
            in_gap = begins < (ends - [len(p) for p in some])[piece]
            data = np.array(coded.ids, "<u4")[~in_gap].tobytes()
            at = [0, *(4 * np.searchsorted(piece[~in_gap], np.arange(len(some)), "right")).tolist()]
            out.update((p, data[at[k] : at[k + 1]]) for k, p in enumerate(some))
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for null or empty text."""
        return self.encode_all([text])[0]

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        return self.encode_all(texts.to_pylist())

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = [self.pieces.findall(t or "") for t in texts]
        known = self._open()[1]
        new = [p for p in set().union(*texts) if p not in known]
        if len(known) + len(new) > HELD_PIECES:
            known.clear()
            new = list(set().union(*texts))
        found = self._encode(new) if new else {}
        known.update((p, ids) for p, ids in found.items() if len(p) <= LONGEST_HELD)
        if any(len(p) > LONGEST_HELD for p in new):
            known = known | found
        return [b"".join([known[p] for p in t]) for t in texts]


def byte_level_encoder(path: str) -> PieceEncoder:
    """For byte-level tokenizers, which keep white space and join one space to the word after it."""
    return PieceEncoder(path, SPACED_PIECES, "\n")


def word_encoder(path: str) -> PieceEncoder:
    """For tokenizers that drop the white space between words."""
    return PieceEncoder(path, BARE_PIECES, " ")
