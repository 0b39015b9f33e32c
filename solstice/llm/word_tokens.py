"""Token ids of whole texts from the tokenizers library, each distinct word encoded once.

Both kinds of vocabulary cut text at a lone space or line end before they merge anything,
so the ids of a text are the ids of its words in a row.  Texts with other white space go
to the library whole.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from solstice.llm.word_ids import WordIds

#: White space other than lone spaces and line ends, as Arrow's regular expressions spell it.
OTHER_SPACE = "".join(rf"\x{{{code:x}}}" for code in range(0x3001) if chr(code).isspace() and chr(code) not in " \n")
#: Marks that never belong to the letters or digits before them: all of ASCII but the apostrophe.
END_MARKS = string.punctuation.replace("'", "")


def lowers_only(normalizer: dict | None) -> bool:
    """Whether a vocabulary's normalizer turns ASCII letters and digits into lower case and does no more to them."""
    steps = (normalizer or {}).get("normalizers", [normalizer])
    rest = [step for step in steps if step and step["type"] not in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")]
    spaces = all(step["type"] == "Replace" and step["pattern"] == {"Regex": r"\s+"} for step in rest)
    return spaces and any(step and step["type"] == "Lowercase" for step in steps)


class ByteLetters(dict):
    """How byte-level vocabularies spell a character, by its code point."""

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.level.pre_tokenize_str(chr(code))[0][0]
        return spelled


class WordTokens(WordIds):
    """Ids of a word, with the space before it if it has one, as bytes of 32-bit integers."""

    # Merging a word again is cheap, so these encoders spare memory.
    most_known, together = 300_000, 1 << 22

    def __init__(self, tokenizer_file: str, names_are_text: bool = False):
        super().__init__()
        self.part = lru_cache(1 << 16)(self.work_out)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = names_are_text
        # The library takes these names out of a text before it looks for words.
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()
                 if not (names_are_text and token.special)]
        #: What only texts hold that go to the library whole.
        self.unusual = "|".join([rf"[{OTHER_SPACE}]|^[ \n]|[ \n][ \n]|[ \n]$", *names])
        self.merge, self.letters = self.tokenizer.model.tokenize, ByteLetters()
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.lowers = lowers_only(json.loads(self.tokenizer.to_str())["normalizer"])
        #: What a space before a word turns into; nothing where the vocabulary leaves spaces out.
        self.mark = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]

    def normal(self, text: str) -> str:
        """What the library's normalizer makes of a text; plain lower case needs no call to it."""
        return text.lower() if self.lowers and text.isascii() and text.isalnum() else self.normalize(text)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        """Letters alone are one unit to merge, so they skip the search for units."""
        bare = word[1:] if word[:1] == " " else word
        if not bare.isalpha() or not (bare := self.normal(bare)).isalpha():
            return self.whole(word)
        spelled = bare if bare.isascii() else bare.translate(self.letters)
        return array("I", [token.id for token in self.merge(self.mark + spelled if word[0] == " " else spelled)]).tobytes()

    def work_out(self, word: str) -> bytes:
        start = word.rstrip(END_MARKS)
        if start != word and self.normal(start[-1:])[-1:].isalnum():  # lower case may end in an accent of its own
            return self.part(start) + self.part(word[len(start):])
        return self.word(word)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as bytes of 32-bit integers; a null text has none."""
        unusual = pc.match_substring_regex(texts, self.unusual).fill_null(False)
        joined = self.join_words(pc.if_else(unusual, "", texts))
        for text, whole, ids in zip(texts, unusual.to_pylist(), joined):
            yield self.whole(text.as_py()) if whole else ids

    def encode(self, text: str) -> bytes:
        return next(self.encode_all(pa.array([text])))


@lru_cache(1)
def word_tokens(tokenizer_file: str, names_are_text: bool = False) -> WordTokens:
    """One encoder for each worker process, so that its words stay known from task to task.

    A text may hold the name of a special token, such as an end mark.  The library gives it the
    token's id; with ``names_are_text`` it is encoded like any other text, which keeps texts from
    ending a training document early.
    """
    return WordTokens(tokenizer_file, names_are_text)
