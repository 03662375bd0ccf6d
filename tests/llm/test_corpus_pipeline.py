"""The corpus pipeline on a few rows: what has to go goes, the rest stays."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run

# Text made up for the test from a few common words.
WORDS = {"en": "the of and that with from this have which their would there about water people".split(),
         "de": "der die und nicht ein werden auch durch zwischen über können straße menschen wasser haus".split()}


def test_run(spark, tmp_root):
    pick, rows = random.Random(3), []
    for i in range(160):
        lang = "de" if i % 4 == 0 else "en"
        rows.append((i, " ".join(pick.choices(WORDS[lang], k=80)) + ".", lang if i % 5 else None, "s"))
    rows += [(1000, rows[1][1].upper(), "en", "s"), (1001, rows[2][1] + " indeed", "en", "s"), (1002, "12 34 !!", None, "s"), (1003, None, "en", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_root}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_root}/labels.parquet")
    got = {r.doc_id: r for r in run(spark, tmp_root).collect()}
    assert len(STAGES) == 5 and set(got) == set(range(160)) - {1} | {1000}
    assert all(len(r.ids) > 60 and r.decoded for r in got.values())
