"""Byte-level BPE encoding of whole texts, with a cache of encoded words.

A token never spans a space that has other characters on both sides: the space
opens the next token. A text without neighbouring white space can therefore be
encoded word by word, and words repeat; any other text is encoded in one piece.
Ids are little-endian 32-bit integers.
"""

import base64
import re

import numpy as np
import tiktoken

# The split pattern that the vocabulary was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that is too long for the pattern, up to its last character, which may belong to the next word.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(rf"({SPACE}{{1000,}}(?={SPACE}|\Z))")
MAX_WORDS = 300_000
MAX_LENGTH = 48


class SpaceRun(Exception):
    """A space has more white space beside it, so the text cannot be encoded word by word."""


class WordCache(dict):
    """Word -> bytes of the token ids of a space and the word."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise SpaceRun
        ids = self.encode(" " + word)
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = ids
        return ids


class BpeEncoder:
    """Encodes texts with the ranks in ``path`` (one base64 token and its id per line) and one end-of-text id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        end = len(ranks)
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": end})
        lengths = np.zeros(end + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        lengths[end] = len("<|endoftext|>")
        self.token_bytes = lengths
        self.words = WordCache(self._whole)

    def _whole(self, text: str) -> bytes:
        try:
            ids = self.model.encode(text, allowed_special="all")
        except ValueError:  # the pattern gave up on very long white space
            ids = []
            for i, part in enumerate(LONG_SPACE.split(text)):
                ids += self.model._encode_single_piece(part) if i % 2 else self.model.encode(part, allowed_special="all")
        return np.array(ids, "<i4").tobytes()

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text; the end-of-text string becomes its own id."""
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise SpaceRun
            ids = self._whole(first) + b"".join(map(self.words.__getitem__, rest))
        except SpaceRun:
            ids = self._whole(text)
        return np.frombuffer(ids, "<i4")


_encoders: dict[str, BpeEncoder] = {}


def encoder(path: str) -> BpeEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = BpeEncoder(path)
    return _encoders[path]
