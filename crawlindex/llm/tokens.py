"""Token ids of a public byte-level BPE vocabulary, fast enough for whole corpora."""

from __future__ import annotations

import array
import json
import re

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts text into words, as patterns of the two libraries.
_WORDS = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_WORDS_EXACT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that the two patterns may class differently.
_UNUSUAL = re.compile(r"[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0558-\u1fff\u2070-\U0010ffff]")
#: Runs of blanks that the faster library can't hold.
_LONG_RUN = re.compile(r"\s{50000}")
_CACHED_WORDS = 500_000


class TokenIds:
    """Encodes texts as little-endian 32-bit ids, equal to those of the ``tokenizers`` library.

    Takes the content of a tokenizer's JSON file, so that executors need no file.
    Words that repeat are looked up, others are encoded once.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._added = [t["content"] for t in model.get("added_tokens", [])]
        vocabulary = model["model"]["vocab"]
        self.size = 1 + max([*vocabulary.values(), *(t["id"] for t in model.get("added_tokens", []))])
        size = 256 + len(model["model"]["merges"])
        byte_of = _byte_of()
        ranks = {bytes(map(byte_of.__getitem__, w)): i for w, i in vocabulary.items() if i < size}
        self._words = tiktoken.Encoding(
            "words", pat_str=_WORDS_EXACT, mergeable_ranks=ranks, special_tokens={}
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self._added) or (len(text) >= 50_000 and _LONG_RUN.search(text)):
            return array.array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        if _UNUSUAL.search(text):
            return array.array("I", self._words.encode_ordinary(text)).tobytes()
        words = _WORDS.findall(text)
        cache = self._cache
        try:
            return b"".join(map(cache.__getitem__, words))
        except KeyError:
            if len(cache) > _CACHED_WORDS:
                cache.clear()
            for word in set(words):
                if word not in cache:
                    cache[word] = array.array("I", self._words.encode_ordinary(word)).tobytes()
            return b"".join(map(cache.__getitem__, words))


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
