from __future__ import annotations

import random

import pytest

from solstice.llm import line_dedup
from solstice.llm.line_dedup import remove_repeated_lines


def test_the_first_place_keeps_a_line(spark):
    line, other = "A line with just enough words.", "Another line, also long enough now."
    texts = [f"Title\n{line}\n{other}", f"{line.upper()}\nShort.\n  {line}", None, "", f"{other}", "Short.\nShort."]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, line, "x")], "doc_id long, text string, removed string")
    found = {r.doc_id: r for r in remove_repeated_lines(rows, min_words=5).collect()}
    assert [found[i].text for i in range(6)] == [texts[0], "Short.\n", None, "", "", "Short.\nShort."]
    assert found[None].text == line
    spans = [(s.start, s.length) for s in found[1].removed]
    assert [texts[1][a:a + n] for a, n in spans] == [line.upper() + "\n", "  " + line]
    assert remove_repeated_lines(rows.limit(0)).count() == 0


def test_short_lines_go_with_their_block(spark):
    block = "Roses\nare red,\nviolets are blue.\nThe end."
    texts = [f"Poem\n{block}\nMore of the first.", f"Verse\n{block}\nMore of the second.", "The end.\nRoses", "See below.\nViolets are blue."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(rows, min_words=7).collect()}
    assert found == {0: texts[0], 1: "Verse\nMore of the second.", 2: texts[2], 3: texts[3]}


def test_a_passage_within_lines_goes_too(spark):
    passage = "The river rose at night. By noon the lower\nfields lay under water! Nobody had seen it coming."
    texts = [f"Here is the news. {passage} More tomorrow.", f"He wrote to them: hello. {passage}\nThen he left.",
             f"Here it comes again. {passage} Really? Yes.",
             "The river rose at night. So we heard."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeated_lines(rows, min_words=10).collect()}
    assert [found[i].text for i in range(4)] == [
        texts[0], "He wrote to them: hello. \nThen he left.", "Here it comes again. \nReally? Yes.", texts[3]]
    assert [texts[1][a:a + n] for a, n in found[1].removed] == [
        "The river rose at night. By noon the lower", "fields lay under water! Nobody had seen it coming.\n"]


def test_cries_of_one_word_do_not_add_up(spark):
    cries = "Stop! Go! Wait! Run! Come! Look! Hide! Jump!".split()
    texts = [" ".join(cries), " ".join(cries[::-1]), " ".join(cries)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(rows, min_words=6).collect()} == {0: texts[0], 1: texts[1], 2: ""}


@pytest.mark.parametrize("common", [2, 1000])
def test_same_cuts_as_comparing_all_lines(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    draw = random.Random(common)
    lines = [" ".join(draw.choices("abcdef", k=draw.randint(1, 6))) for _ in range(40)] + ["", "  ", "the common line"] * 6
    texts = ["\n".join(draw.choices(lines, k=draw.randint(0, 12))) for _ in range(80)]
    seen, expected = set(), []
    for text in texts:
        rows = text.splitlines(keepends=True)
        later = []
        for row in rows:
            key = tuple(row.split())
            later.append(bool(key) and key in seen)
            seen.add(key)
        full = [i for i, row in enumerate(rows) if row.split()]
        cut = set()
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                part = full[a:b]
                if all(later[i] for i in part) and sum(len(rows[i].split()) for i in part) >= 8:
                    cut.update(part)
        expected.append("".join(row for i, row in enumerate(rows) if i not in cut))
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, found_id int")
    found = {r.doc_id: r.text for r in remove_repeated_lines(rows.repartition(5), min_words=8).collect()}
    assert found == dict(enumerate(expected))
