"""Test each stage of the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tenantlens.llm.corpus import read_table, deterministic_uniform
from tenantlens.llm.jobs import LANGUAGE_TARGETS
from tenantlens.scratch import materialize
from tests.llm.samples import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    random_text,
)
from tests.llm.test_jaccard import reference_clusters
from tests.llm.test_pii import reference_pii_spans


def write_positive_labels(directory, doc_ids):
    labels = pa.table({"doc_id": doc_ids, "quality": [1] * len(doc_ids)})
    pq.write_table(labels, directory / "labels.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, ratings, plain_ids
):
    docs = original = read_table(spark, corpus_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == original.dtypes
        outputs.append({row.doc_id: row for row in docs.collect()})
    filtered, deduplicated, redacted, sampled = outputs

    assert (
        all(ratings.get(doc_id, 1) for doc_id in filtered)
        and len(filtered) > 0.7 * original.count()
    )
    groups = reference_clusters([(row.doc_id, row.text) for row in filtered.values()])
    assert (
        deduplicated.keys()
        == {component_id for _, _, component_id in groups}
        != filtered.keys()
    )

    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    for doc_id, row in redacted.items():
        assert not reference_pii_spans(row.text) and row.n_chars == len(row.text)
        assert (row == deduplicated[doc_id]) == (
            not reference_pii_spans(deduplicated[doc_id].text)
        )

    assert sampled.items() < redacted.items()
    total_tokens = sum(len(plain_words(row.text)) for row in redacted.values())
    for lang, weight in LANGUAGE_TARGETS.items():
        tokens = sum(
            len(plain_words(row.text)) for row in sampled.values() if row.lang == lang
        )
        assert tokens / total_tokens == pytest.approx(
            corpus_pipeline.TOKEN_BUDGET * weight, abs=0.05
        )

    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: row.ids for row in encoded} == {
        doc_id: plain_ids(row.text) for doc_id, row in sampled.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    corpus_dir = write_positive_labels(tmp_path, [5])
    is_sampled = (
        deterministic_uniform("doc_id", "text") >= 1 - corpus_pipeline.TOKEN_BUDGET
    )
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    result = stage(spark, docs, corpus_dir)
    output_rows = result.collect()
    input_rows = Counter(docs.collect())
    output_ids = Counter(row.doc_id for row in output_rows)
    input_ids = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    if name == "bpe_encoding":
        assert output_ids == input_ids and all(
            row.n_tokens == len(row.ids) for row in output_rows
        )
        assert set(CLASHING_NAMES) <= set(result.columns)
    else:
        assert result.dtypes == docs.dtypes and Counter(output_rows) <= input_rows
    expected = {
        "quality_rules": Counter([5, 6, 6, 7, 7, None, -1]),
        "near_duplicates": input_ids - Counter([6, 7]),
        "personal_data": input_ids,
        "domain_mix": Counter(row.doc_id for row in docs.where(is_sampled).collect()),
        "bpe_encoding": input_ids,
    }
    assert output_ids == expected[name]
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []


def test_pipeline_supports_many_languages_and_custom_targets(spark, tmp_path):
    texts = [
        random_text(n, 200).replace(" ", f" {random_text(n + 1000, 1)}x ")
        for n in range(200)
    ]
    docs = {"doc_id": range(200), "text": texts, "lang": [f"l{n}" for n in range(200)]}
    pq.write_table(
        pa.table(docs | {"n_chars": [*map(len, texts)]}), tmp_path / "documents.parquet"
    )
    encoded = corpus_pipeline.run(
        spark, write_positive_labels(tmp_path, range(200)), {"l7": 0}, 1.0
    )
    assert sorted(row.doc_id for row in encoded.collect()) == [
        n for n in range(200) if n != 7
    ]
