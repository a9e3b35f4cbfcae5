"""Token ids from the ``tokenizers`` library, each distinct piece encoded once.

The library takes most of its time for normalising and splitting text.  A
batch's words are therefore split once and only their distinct pieces go to the
library, and a worker remembers the pieces it has met.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer, normalizers

from crashlens.llm.vocabulary import WORD_END, vocabulary

#: Pieces a worker remembers, and pieces handed to the library in one text.
REMEMBERED, TOGETHER = 400_000, 500


class LibraryEncoder:
    """Encodes pre-split pieces; see :func:`crashlens.llm.vocabulary.encode_texts`."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Pieces are normalised already; doing it again would change some.
        self.of_pieces = Tokenizer.from_str(self.tokenizer.to_str())
        self.of_pieces.normalizer = normalizers.Sequence([])
        self.ends = np.array([label.endswith(WORD_END) for label in vocabulary(path).labels])
        self.given = {"": b""} | {p: np.int32(t).tobytes() for p, t in vocabulary(path).special_pieces.items()}
        self.known = dict(self.given)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known = dict(self.given)
        new = [p for p in pieces if p not in self.known]
        texts = [" ".join(new[k : k + TOGETHER]) for k in range(0, len(new), TOGETHER)]
        encoded = self.of_pieces.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array([i for e in encoded for i in e.ids], np.int32)
        # Only the last token of a piece carries the word end.
        cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
        packed = ids.tobytes()
        self.known.update(zip(new, map(packed.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        found = [self.known[p] for p in pieces]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


@functools.lru_cache(maxsize=1)
def library_encoder(path: str) -> LibraryEncoder:
    """The encoder of the vocabulary at ``path``, kept for the life of the process."""
    return LibraryEncoder(path)
