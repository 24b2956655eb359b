"""Tests that each corpus pipeline stage removes exactly the records it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martforge.runtime import spill
from tests.support.settings import losing_shuffle_files


@pytest.fixture(scope="module")
def planted(sample, sample_documents, tmp_path_factory):
    """Create an input directory with 60 clean documents followed by test cases for each stage."""
    benchmark = pq.read_table(f"{sample}/benchmark.parquet")
    # Reverse the word order so the sample texts contain no benchmark items and do not duplicate each other.
    candidates = [
        row for row in sample_documents if len(set(row["text"].split())) > 150
    ]
    distinct_docs = {
        min(row["text"].split(), key=lambda word: (-len(word), word)): row
        for row in candidates
    }
    clean_docs = [
        (row["text"].split()[::-1][:200], row["lang"])
        for row in list(distinct_docs.values())[:60]
    ]
    lines = [
        [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
        for words, _ in clean_docs
    ]
    texts = {
        doc_id: ("\n".join(lines[doc_id]), lang)
        for doc_id, (_, lang) in enumerate(clean_docs)
    }
    texts |= {
        100: (None, "en"),
        101: ("12 34 ...", None),
        200: texts[0],
        201: (
            "\n".join([" ".join(sorted(clean_docs[1][0])), *lines[1][:3]]),
            clean_docs[1][1],
        ),
        300: (" ".join(clean_docs[2][0][1:]), None),
        400: (
            " ".join(clean_docs[3][0][::2])
            + " "
            + benchmark["text"][0].as_py()
            + " "
            + " ".join(clean_docs[3][0][1::2]),
            None,
        ),
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": None,
            "n_chars": len(text or ""),
            "kept": "extra",
        }
        for doc_id, (text, lang) in [*texts.items(), (5, texts[5])]
    ]
    input_dir = tmp_path_factory.mktemp("planted")
    pq.write_table(pa.Table.from_pylist(rows), input_dir / "documents.parquet")
    pq.write_table(benchmark, input_dir / "benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_expected_documents(spark, planted):
    docs_df, removed_ids = spark.read.parquet(f"{planted}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spill(stage(spark, docs_df, planted))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name] = sorted(
            doc_id
            for (doc_id,) in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert removed_ids == {
        "language_id": [100, 101],
        "line_dedup": [200],
        "near_dedup": [5, 300],
        "decontamination": [400],
    }
    deduped_row = docs_df.where("doc_id = 201").first()
    assert "\n" not in deduped_row.text and deduped_row.n_chars == len(deduped_row.text)


def test_packs_same_documents_after_shuffle_file_loss(spark, planted):
    with losing_shuffle_files(spark):
        packed_rows = corpus_pipeline.run(spark, planted).collect()
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == [
        *range(60),
        201,
    ]


def test_empty_tables(spark, planted, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{planted}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
