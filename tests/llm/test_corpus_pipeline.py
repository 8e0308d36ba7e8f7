"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from marketbars.llm import jobs

TEXTS = ["The quick brown fox jumps over the lazy dog today", "Seven grey geese fly slowly across a wide and silent lake"]


def test_one_row_stays_of_near_copies_with_shared_or_missing_ids(spark):
    rows = [(None, TEXTS[0]), (2, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[1]), (None, TEXTS[1]), (3, "one of its kind")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == [(1, TEXTS[0]), (3, "one of its kind"), (None, TEXTS[1])]


def test_mixed_languages_reach_the_weights_of_the_language_mixture(spark):
    """Each made-up language has letters of its own and as many words as the others."""
    random = np.random.default_rng(11)
    letters = {"en": "abcd", "de": "efgh", "fr": "ijkl", "es": "mnop"}
    text = lambda lang: " ".join("".join(random.choice(list(letters[lang]), 5)) for _ in range(60))
    rows = [(4 * i + n, text(lang), lang) for i in range(250) for n, lang in enumerate(letters)]
    mixed = corpus_pipeline.mix_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    counts = {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()}
    for lang, weight in jobs.LANGUAGE_WEIGHTS.items():
        assert counts[lang] / sum(counts.values()) == pytest.approx(weight, abs=0.02)


def test_toxic_documents_go_and_others_stay(spark, scratch_dir):
    """The telling words are made up, as are all texts."""
    random = np.random.default_rng(5)
    plain, toxic = ([f"{start}{i}ing" for i in range(60)] for start in ("ordinary", "abominable"))
    rows = [(i, " ".join([*random.choice(plain, 30 + i % 7), *random.choice(plain if i % 5 else toxic, 8)])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows if i < 1000], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    odd = spark.createDataFrame([(None, None), (None, ""), (-1, "ordinary1ing " * 20_000)], docs.schema)
    left = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs.union(odd), str(scratch_dir)).collect()}
    assert left >= {None, -1}
    assert sum(i in left for i, _ in rows if i % 5) >= 0.97 * 1200 and sum(i in left for i, _ in rows if i % 5 == 0) <= 0.05 * 300
