"""Token ids and counts of whole texts by the ``tokenizers`` library.

Most words of a corpus come back again and again, so a text is cut at places
where its tokenizer always starts anew, each distinct piece is encoded once
and remembered, and the results are put together.  The outcome equals that of
encoding the whole text; the cuts below are safe for these two kinds of
tokenizer only, which the constructors check.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

#: Pieces that a process remembers: the first it meets, among which the common ones are.
MEMORY_PIECES = 500_000
#: Longer pieces are encoded but not remembered.
MEMORY_PIECE_LENGTH = 64
#: Texts to hand over at once: enough to share new pieces, few enough to hold their encodings.
TEXTS = 200
#: New pieces to encode at once; the library's results are much larger than the ids in them.
PIECES = 5000


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer of a ``.json`` file, loaded once per process, on one thread, without padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _settings(part) -> dict:
    """The settings of a tokenizer's normalizer or pre-tokenizer; empty if it has none."""
    return json.loads(part.__getstate__()) if part else {}


def _specials_without_space(tokenizer) -> bool:
    return not any(re.search(r"\s", t.content) or t.lstrip or t.rstrip or t.single_word
                   for t in tokenizer.get_added_tokens_decoder().values())


def _place(piece: str | bytes, known: dict, here: dict) -> dict:
    """Where to keep a new piece: in the memory, if it is short and there is room, or for this call only."""
    return known if len(piece) <= MEMORY_PIECE_LENGTH and len(known) < MEMORY_PIECES else here


class ByteLevelCounter:
    """Token counts for byte-level BPE whose pattern attaches one leading space to a word.

    Before a space that a non-space character follows, that pattern always
    begins a new word, whatever stands before.  Texts are cut there.
    """

    CUT = re.compile(r" (?=\S)")

    def __init__(self, path: str) -> None:
        self.tokenizer = load(path)
        pre = _settings(self.tokenizer.pre_tokenizer)
        self.exact_pieces = (
            pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and self.tokenizer.normalizer is None and _specials_without_space(self.tokenizer)
        )
        self.after_space: dict[str, int] = {}

    def encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self.exact_pieces:
            return [len(self.encode(t)) for t in texts]
        known = self.after_space
        cut = [self.CUT.split(t) for t in texts]
        heads = [len(e) for e in self.tokenizer.encode_batch_fast([p[0] for p in cut], add_special_tokens=False)]
        new = {w for p in cut for w in p[1:] if w not in known}
        new = list(new)
        here = {}
        for k in range(0, len(new), PIECES):
            some = new[k:k + PIECES]
            found = self.tokenizer.encode_batch_fast([" " + w for w in some], add_special_tokens=False)
            for w, e in zip(some, found):
                _place(w, known, here)[w] = len(e)
        return [h + sum([known[w] if w in known else here[w] for w in p[1:]]) for h, p in zip(heads, cut)]


class WordEncoder:
    """Token ids for BPE that drops white space and treats what lies between separately.

    A word also ends where punctuation or a digit follows an ASCII letter, unless a
    special string may lie there.  Words of ASCII letters need no normalising but
    lower case, so the tokenizer's model encodes them without the steps before it.
    """

    WORD_END = re.compile(rb"[!-@\[-`{}~](?<=[A-Za-z].)")

    def __init__(self, path: str) -> None:
        self.tokenizer = load(path)
        steps = _settings(self.tokenizer.pre_tokenizer).get("pretokenizers", [])
        pattern = steps[0].get("pattern", {}).get("Regex", r"\s") if steps else r"\s"
        self.exact_pieces = (
            bool(steps) and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and r"\s" not in re.sub(r"\[\^[^\]]*\]", "", pattern)
            and _specials_without_space(self.tokenizer)
        )
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters_apart = (
            self.exact_pieces and r"[\p{L}]+" in pattern.split("|") and not any(self.WORD_END.search(t.encode()) for t in specials)
            and all(self._letters(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in ("The", "zyxwvuTSRQ", "i"))
        )
        self.known: dict[bytes, bytes] = {}

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.lower())]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pack = lambda ids: array("I", ids).tobytes()
        if not self.exact_pieces:
            return [pack(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
        known, apart = self.known, self.letters_apart
        cut = [(self.WORD_END.sub(rb" \g<0>", t.encode()) if apart else t.encode()).split() for t in texts]
        here, new = {}, []
        for w in set().union(*cut).difference(known):
            if apart and w.isalpha():
                _place(w, known, here)[w] = pack(self._letters(w.decode()))
            else:
                new.append(w)
        for k in range(0, len(new), PIECES):
            some = new[k:k + PIECES]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            for w, e in zip(some, found):
                _place(w, known, here)[w] = pack(e.ids)
        known.update(here)
        found = [b"".join(map(known.__getitem__, p)) for p in cut]
        for w in here:
            del known[w]
        return found


@lru_cache(maxsize=2)
def byte_level_counter(path: str) -> ByteLevelCounter:
    """One counter per process, so that later tasks know what earlier ones have met."""
    return ByteLevelCounter(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process, so that later tasks know what earlier ones have met."""
    return WordEncoder(path)
