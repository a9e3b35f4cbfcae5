"""A public byte-level BPE vocabulary with word ends: pre-splitting and a trie.

The file is in the JSON format of the ``tokenizers`` library.  Everything here
works on the distinct words of a batch, since a text's words repeat: white space
always separates tokens in these vocabularies, so a text's tokens are its
words' tokens, one after the other.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from crashlens.llm.batches import offsets_of, runs, split_words, sums_by_run
from crashlens.llm.patterns import EVERY_CHARACTER, as_ranges, spelled_out

WORD_END = "</w>"


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Entries, merges and pre-splitting rules of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for label, token in [*self.ids.items(), *self.special.items()]:
            self.labels[token] = label
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} normalises text by {steps}, which is not supported")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Between words stands a line feed, and a special token is written as its number
        # between tabs: words hold neither character.
        self._pieces = re.compile(r"\n|\t\d+\t|" + spelled_out(split, _members))
        self._special_strings = {s: f"\t{k}\t" for k, s in enumerate(self.special)}
        self.special_pieces = {number: self.special[s] for s, number in self._special_strings.items()}

    def pieces(self, words: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Pre-split ``words``: the distinct pieces, each word's pieces as indices into them, and their counts."""
        for special, number in self._special_strings.items():
            words = pc.replace_substring(words, special, number)
        return cut_words(lowered(words), self._pieces)


@functools.cache
def _members(character_class: str) -> str:
    """The characters that the ``tokenizers`` library counts to a class, as ranges."""
    split = pre_tokenizers.Split(Regex(f"{character_class}+"), "removed", invert=True)
    return as_ranges("".join(found for found, _ in split.pre_tokenize_str(EVERY_CHARACTER)))


def lowered(words: pa.Array) -> pa.Array:
    """``words`` composed (NFC) and in lower case, as the ``tokenizers`` library does it."""
    plain = pc.string_is_ascii(words)
    others = words.filter(pc.invert(plain))
    if not len(others):
        return pc.ascii_lower(words)
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(others)], others), "\n")[0].as_py()
    changed = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str(text)
    return pc.replace_with_mask(pc.ascii_lower(words), pc.invert(plain), pa.array(changed.split("\n"), pa.string()))


def cut_words(words: pa.Array, pieces: re.Pattern) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct ``pieces`` of words, each word's as indices into them, and their counts.

    The pattern must also find single line feeds.
    """
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py()
    found = pa.array(pieces.findall(text), pa.string()).dictionary_encode()
    distinct, codes = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
    between = -1
    if len(words) > 1:
        between = distinct.index("\n")
        distinct[between] = ""
    breaks = codes == between
    counts = np.bincount(np.cumsum(breaks)[~breaks], minlength=len(words))
    return distinct, codes[~breaks], counts


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, loaded once per process."""
    return Vocabulary(path)


class Trie:
    """A byte trie of a vocabulary, walked from one position of many pieces at once."""

    def __init__(self, entries: Vocabulary):
        as_byte = byte_characters()
        children: list[dict[int, int]] = [{}]
        inner, final = [-1], [-1]
        for label, token in entries.ids.items():
            ends = label.endswith(WORD_END) and label != WORD_END
            node = 0
            for character in label.removesuffix(WORD_END) if ends else label:
                node = children[node].setdefault(as_byte[character], len(children))
                if node == len(children):
                    children.append({})
                    inner.append(-1)
                    final.append(-1)
            (final if ends else inner)[node] = token
        # Nodes with children come first, so that only they need a row of the table.
        order = sorted(range(len(children)), key=lambda k: (not children[k], k))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        #: No entry is longer, in bytes.
        self.depth = max(map(len, entries.ids))
        self.branching = sum(map(bool, children))
        self.child = np.zeros((self.branching, 256), np.int32)
        for row, node in enumerate(order[: self.branching]):
            for byte, child in children[node].items():
                self.child[row, byte] = place[child]
        self.inner, self.final = np.array(inner, np.int32)[order], np.array(final, np.int32)[order]

    def arcs(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every vocabulary entry at every place of every piece.

        Yields (from, to, token): positions number the gaps between the bytes of
        all pieces, ``len(piece) + 1`` for each piece.  All arcs into a position
        come before those out of it, and no position occurs twice in one array.
        """
        data = np.frombuffer(pieces.cast(pa.binary()).buffers()[2] or b"", np.uint8)
        at = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        lengths, starts = np.diff(at), at[:-1]
        gaps = starts - at[0] + np.arange(len(pieces))
        left = np.arange(len(pieces))
        for i in range(int(lengths.max(initial=0))):
            left = left[lengths[left] > i]
            rows, node, size = left, np.zeros(len(left), np.int32), i
            while len(rows):
                node = self.child[node, data[starts[rows] + size]]
                size += 1
                rows, node = rows[node > 0], node[node > 0]
                ended = lengths[rows] == size
                token = np.where(ended, self.final[node], self.inner[node])
                hit = token >= 0
                yield gaps[rows[hit]] + i, gaps[rows[hit]] + size, token[hit]
                on = ~ended & (node < self.branching)
                rows, node = rows[on], node[on]


@functools.lru_cache(maxsize=2)
def trie(path: str) -> Trie:
    """The trie of the vocabulary at ``path``, built once per process."""
    return Trie(vocabulary(path))


def word_codes(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words and each word's index among them."""
    coded = pc.dictionary_encode(words)
    return coded.dictionary, coded.indices.to_numpy()


Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def encode_texts(texts: pa.Array, path: str, encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of whole texts, one text after the other, and each text's token count.

    ``encode`` turns the batch's distinct pre-split pieces into ids; each
    text's ids are then put together from its words' pieces.
    """
    words, word_counts = split_words(texts)
    distinct, word_code = word_codes(words)
    pieces, piece_code, piece_counts = vocabulary(path).pieces(distinct)
    ids, id_counts = encode(pieces)
    # Distinct words as runs of ids, then texts as runs of words.
    word_ids = ids[runs(offsets_of(id_counts)[:-1][piece_code], id_counts[piece_code])]
    word_sizes = sums_by_run(id_counts[piece_code], piece_counts)
    flat = word_ids[runs(offsets_of(word_sizes)[:-1][word_code], word_sizes[word_code])]
    return flat, sums_by_run(word_sizes[word_code], word_counts)
