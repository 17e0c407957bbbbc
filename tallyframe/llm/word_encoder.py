"""Token ids for whole texts, encoding each distinct word only once.

The tokenizer never joins text across white space, so a text's ids are the ids
of its words one after another. Corpora repeat their words, and looking a word
up is far cheaper than encoding it.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Remembered words per Python worker, about 250 bytes each; beyond it the memory
# starts anew. Workers outlive their tasks, so all they meet adds up.
REMEMBERED_WORDS = 300_000

LATIN = "a-zß-öø-ɏ"
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-įıĲ-ɏ]+")
PLAIN_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")
# Punctuation between a word and a space is a piece of its own. Setting it off
# leaves far fewer distinct words.
CLOSING_MARKS = r"([a-z0-9à-öø-ɏ])([!-&(-/:-@\[-`{-~]+)( |$)"
PROBES = ("it's", "Naïve,", "X123!?", "we'll...", "ÉCOLE", "straße-7", "[a]")


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with the lower-casing word vocabulary in ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.words: dict[str, bytes] = {}
        # Plain Latin words can skip Unicode normalisation, the slow part, if
        # the file splits and lower-cases them as PLAIN_PIECE does.
        self.direct = all(self.encode_plain(w) == self.encode_fully(w) for w in PROBES)

    def encode_fully(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_plain(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in PLAIN_PIECE.findall(word.lower()):
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
            ids += [token.id for token in self.model.tokenize(spelled)]
        return array("I", ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        plain = self.direct and PLAIN_WORD.fullmatch(word) and "<|" not in word
        return self.encode_plain(word) if plain else self.encode_fully(word)

    def encode_distinct(self, words: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known = list(map(self.words.get, words))
        for place, ids in enumerate(known):
            if ids is None:
                known[place] = self.words[words[place]] = self.encode_word(words[place])
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text; null counts as empty."""
        spaced = pc.replace_substring(texts.fill_null(""), "\n", " ")
        if self.direct and not pc.any(pc.match_substring(spaced, "<|")).as_py():
            spaced = pc.replace_substring_regex(pc.ascii_lower(spaced), CLOSING_MARKS, r"\1 \2\3")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        known = self.encode_distinct(coded.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.array([len(k) // 4 for k in known], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        order = coded.indices.to_numpy()
        repeats = sizes[order]
        ends = np.cumsum(repeats)
        taken = ids[np.repeat(starts[order] - (ends - repeats), repeats) + np.arange(repeats.sum())]
        last_word = np.cumsum(pc.list_value_length(words).to_numpy())
        return taken, np.diff(np.concatenate(([0], ends))[np.concatenate(([0], last_word))])


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file, so that tasks share what it remembers."""
    return WordEncoder(path)
