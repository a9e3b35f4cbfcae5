"""The preparation steps, one after the other, on documents made up for the test."""

from __future__ import annotations

import random

from crashlens.llm import stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_step_keeps_clean_documents_and_acts_on_the_others(spark, tmp_path):
    rng = random.Random(11)
    words = {"en": "the of and to in that is it for with was as".split(), "de": "der die und das nicht ist ein von zu mit auf".split()}
    draw = lambda lang, n: " ".join(rng.choice(words[lang]) if rng.random() < 0.5 else f"{rng.choice(words[lang])}{rng.choice('abcdefg')}{rng.choice(words[lang])}{rng.choice(words[lang])}" for _ in range(n))
    rows = [(k, draw(lang, 150), lang) for k in range(40) for lang in [("en", "de")[k % 2]]]
    passage, leak = draw("en", 60), draw("en", 40)
    rows += [(40, "123 456", "en"), (41, None, None), (42, rows[3][1], "de"), (43, rows[4][1] + " the", "en")]
    rows += [(k, f"{draw('en', 100)} {passage} {draw('en', 80)}", "en") for k in (44, 45)]
    rows += [(46, f"{draw('en', 100)}\n{leak} {draw('en', 80)}", "en")]
    docs = spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t, lang in rows], COLUMNS)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    start = ids(docs)

    docs = stages.known_languages(spark, docs, str(tmp_path))
    assert ids(docs) == start - {40, 41}
    docs = stages.distinct_documents(spark, docs, str(tmp_path))
    assert {42, 43}.isdisjoint(ids(docs)) and len(ids(docs)) == len(start) - 4
    before = {r.doc_id: r for r in docs.collect()}
    docs = stages.unrepeated_passages(spark, docs, str(tmp_path))
    after = {r.doc_id: r for r in docs.collect()}
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert [k for k in before if before[k] != after[k]] == [45]
    assert passage not in after[45].text and after[45].n_chars == len(after[45].text)
    docs = stages.uncontaminated_documents(spark, docs, str(tmp_path))
    assert ids(docs) == before.keys() - {46}
    assert stages.encoded(spark, docs, str(tmp_path)).where("n_tokens > 0").count() == len(before) - 1
