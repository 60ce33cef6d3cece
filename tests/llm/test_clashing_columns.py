"""Documents keep columns whose names a stage of the pipeline uses for its own work."""

from __future__ import annotations

import pytest

import corpus_pipeline
from conftest import table_folder

OWN = ("size", "shard", "start", "block", "source_no", "lines_dropped", "slot", "_others")


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_extra_columns_come_back_unchanged(spark, stage):
    shared = "\n".join(["Made up header of this site"] * 2)
    rows = [(i, f"{shared}\n" + " ".join(f"word{(i * 31 + k) % 997}" for k in range(40 + i)), "en", f"s{i % 2}", 0, *[f"{c}-{i}" for c in OWN]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in OWN))
    kept = stage(spark, docs, table_folder("sf0.001"))
    assert kept.columns == docs.columns
    found = kept.collect()
    assert found and all(r[c] == f"{c}-{r.doc_id}" for r in found for c in OWN)
    assert stage is corpus_pipeline.reject_poor_documents or stage is corpus_pipeline.keep_one_of_near_copies or all(r.n_chars == len(r.text) for r in found)
