"""Word by word, the ids are those that the library gives for a whole text."""

from __future__ import annotations

import os
import random
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from solstice.llm.word_tokens import WordTokens

from .conftest import ODD_TEXTS

#: Letters, marks and spaces that meet in unusual ways once texts are put together from them at random.
CHARACTERS = "aAbZ09 \n  ,.!?;:'’sdtéÉè½²ⅷΣσςİıßДж日😀̸́‍_-|<>ªǅ\x1c\t\0"


@pytest.mark.parametrize("names_are_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_the_library(tokenizers_dir, name, names_are_text):
    words, draw = WordTokens(os.path.join(tokenizers_dir, name), names_are_text), random.Random(5)
    texts = ["".join(draw.choices(CHARACTERS, k=draw.randint(1, 25))) for _ in range(10_000)]
    texts += [" ".join("".join(draw.choices(CHARACTERS[7:], k=3)).strip() or "x" for _ in range(5)) for _ in range(10_000)]
    texts += [text or "" for text in ODD_TEXTS]
    assert [text for text in texts if words.encode(text) != words.whole(text)] == []
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, name))
    plain = array("I", library.encode("The end.<|endoftext|> Or not.", add_special_tokens=False).ids).tobytes()
    assert (words.encode("The end.<|endoftext|> Or not.") == plain) != names_are_text


def test_plain_words_are_put_in_lower_case_without_the_library(tokenizers_dir, monkeypatch):
    words, normalized = WordTokens(os.path.join(tokenizers_dir, "word_bpe_49k.json")), []
    whole, normalize = words.whole("Some PLAIN words, an été"), words.normalize
    monkeypatch.setattr(words, "normalize", lambda text: normalized.append(text) or normalize(text))
    assert words.encode("Some PLAIN words, an été") == whole
    assert "été" in normalized and not any(text and text.isascii() for text in normalized)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_texts_share_what_is_known_of_words(tokenizers_dir, monkeypatch, name):
    monkeypatch.setattr(WordTokens, "together", 2000)
    monkeypatch.setattr(WordTokens, "most_known", 500)
    words, draw = WordTokens(os.path.join(tokenizers_dir, name)), random.Random(7)
    texts = [" ".join("".join(draw.choices("aebTé.\n", k=draw.randint(1, 4))) for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts += ["", "x" * 5000, *(text or "" for text in ODD_TEXTS), ""]
    array = pa.array([None, *texts, None])
    assert list(words.encode_all(array)) == [b"", *map(words.whole, texts), b""]
    assert list(words.encode_all(array.slice(3, 40))) == [*map(words.whole, texts[2:42])]
    assert list(words.encode_all(array[:0])) == [] and list(words.encode_all(array[:1])) == [b""]


def test_a_word_in_many_texts_is_worked_out_once(tokenizers_dir, monkeypatch):
    words, met = WordTokens(os.path.join(tokenizers_dir, "byte_bpe_50k.json")), []
    work_out = words.work_out
    monkeypatch.setattr(words, "work_out", lambda word: met.append(word) or work_out(word))
    for _ in range(2):
        assert len(set(words.encode_all(pa.array(["One and one and one"] * 50)))) == 1
    assert sorted(met) == [" and", " one", "One"]
