from __future__ import annotations

from collections import Counter

from solstice.llm.line_quality import clean_documents, good_line, line_quality, repeated_window_words


def covered_by_repeats(words, size=8):
    """Each word's membership in a repeated window, the slow way."""
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(windows)
    return sum(any(counts[windows[i]] > 1 for i in range(max(0, at - size + 1), min(at + 1, len(windows))))
               for at in range(len(words)))


def test_repeated_windows_count_each_covered_word_once():
    base = [b"w%d" % (i % 11) for i in range(40)]
    for words in ([], base[:8], base, [b"a"] * 9, base[:11] + [b"x"] + base[:9], [b"%d" % i for i in range(99)]):
        assert repeated_window_words(words) == covered_by_repeats(words)


def test_line_rules():
    assert good_line("A plain sentence, as in any book.")
    assert good_line("Title")
    assert not good_line("Home | News | Sports | Contact")
    assert not good_line("many words without any mark of a sentence")
    assert not good_line("Buy** it&&& now!! cheap$$$ today.")
    assert not good_line("Copyright 2020. All rights reserved.")


def test_statistics_and_verdicts(spark, odd_documents):
    rows = {r.doc_id: r.q for r in odd_documents.select("doc_id", line_quality("text").alias("q")).collect()}
    assert len(rows) == odd_documents.count()
    assert all(rows[i].n_words == 0 and rows[i].base_failed and not rows[i].kept for i in range(4))
    assert rows[10].n_symbols == 3 and rows[10].word_chars == 46
    assert rows[7].n_repeat_words == 120 and rows[7].base_failed
    good = "This is a sentence with words enough to stand. " * 1 + "Another one follows here, and it says more than the first."
    junk = good + "\n" + "\n".join(["menu | home | news | sports | weather | all"] * 9)
    texts = spark.createDataFrame([(1, good), (1, good), (2, junk), (3, None)], "doc_id long, text string")
    assert [r.text for r in clean_documents(texts).collect()] == [good, good]
    assert clean_documents(texts.limit(0)).count() == 0


def test_duplicate_lines_need_a_word(spark):
    text = "Same line.\n\n\nSame line.\n \n \nOther.\nSame line."
    found = spark.createDataFrame([(text,)], "text string").select(line_quality("text").alias("q")).first().q
    assert found.n_dup_lines == 2
