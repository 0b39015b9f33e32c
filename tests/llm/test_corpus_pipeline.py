from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from solstice.llm import jobs


def test_every_stage_keeps_columns_and_takes_effect(spark, small_tables):
    docs, counts = jobs.documents(spark, small_tables), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = jobs.saved(stage(spark, docs, small_tables), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert 0 < counts[3] == counts[2] < counts[0] < jobs.documents(spark, small_tables).count()
    packed = corpus_pipeline.packing(spark, docs, small_tables)
    assert packed.select("doc_id").distinct().count() == counts[3]


def test_copies_that_share_four_fifths_are_joined(spark, small_tables):
    words = [f"w{i}" for i in range(100)]
    changed = ["other" if i in (30, 60) else word for i, word in enumerate(words)]  # 86 of 106 runs are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")], "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, small_tables)
    assert sorted(row.doc_id for row in left.collect()) == [1, 3]


def test_packed_pieces_hold_their_tokens(spark, small_tables):
    texts = {1: "A short text.", 2: "word and word, " * 2000}
    rows = corpus_pipeline.packing(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), small_tables).collect()
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in texts.items():
        own = sorted((row.start, row.ids) for row in rows if row.doc_id == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == library.encode(text).ids + [0]


def test_kept_documents_lose_their_bad_lines(spark, small_tables):
    prose = ["This is a sentence with words enough to stand.", "", "Another one follows here, and it says more than the first."]
    text = "\n".join(["Home | News | Sports | Contact", *prose, "All rights reserved."])
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.quality_rules(spark, docs, small_tables).collect()
    assert [tuple(row) for row in left] == [(1, "\n".join(prose), len("\n".join(prose)))]


def test_shared_passages_of_fifty_words_are_cut(spark, small_tables):
    passage = " ".join(f"w{i:03}" for i in range(51))
    docs = spark.createDataFrame([(1, f"One. {passage}", 0), (2, f"Two - {passage}", 0)], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.repeated_strings(spark, docs, small_tables).collect()
    assert sorted(row.text for row in left) == [f"One. {passage}", "Two -"]


def test_stages_take_empty_tables_and_texts(spark, small_tables):
    columns = "doc_id long, text string, lang string, source string, n_chars long, found int"
    odd = spark.createDataFrame([(1, None, None, None, None, 1), (2, "", "en", "x", 0, 1)], columns)
    for docs, left in ((odd.limit(0), 0), (odd, 2)):
        for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.repeated_strings, corpus_pipeline.packing):
            assert stage(spark, docs, small_tables).count() == left
        for stage in (corpus_pipeline.quality_rules, corpus_pipeline.quality_classifier):
            assert stage(spark, docs, small_tables).columns == docs.columns
    assert corpus_pipeline.quality_rules(spark, odd, small_tables).count() == 0
