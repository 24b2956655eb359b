"""Tests for language identification on held-out documents and synthetic languages."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martforge.llm import queries
from martforge.llm.language import features, identify
from martforge.llm.language.ftrl import Example, Ftrl, fit_temperature, softmax
from martforge.llm.language.identify import (
    identify_language,
    filter_identified_languages,
    train_language_model,
)
from tests.llm.corpus import documents, table
from tests.support.compare import assert_same_rows

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ak", "ol", "mit", "ut"],
    "cc": ["да", "нет", "ши"],
}
LABELLED = "text string, lang string"


def sentence(lang, seed, num_words=20):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    counts = {"aa": 2_000, "bb": 60, "cc": 30}
    rows = [
        (sentence(lang, seed), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    edge_cases = [
        (None, "dd"),
        ("123", "dd"),
        (sentence("aa", 0), None),
        *[rows[0]] * 1_000,
    ]
    return train_language_model(
        table(spark, LABELLED, rows + edge_cases), max_examples=150
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample, sample_documents, tmp_path
):
    held_out = {
        row["doc_id"]: row
        for row in sample_documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    predictions = queries.document_languages(spark, sample).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out.keys()
    is_correct = [
        row.lang_pred == held_out[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.97
    assert np.mean([row.score for row in predictions if row.held_out]) == pytest.approx(
        np.mean(is_correct), abs=0.03
    )

    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row
        for row in sample_documents
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled[::-1]), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions)


def test_handles_rare_languages_edge_cases_and_untruncated_long_text(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    long_text = (
        sentence("aa", 1, 200) + " 0" * 400_000 + " " + sentence("cc", 1, 100_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 €!"),
        (None, sentence("bb", -1)),
        *[(4, sentence("aa", -2))] * 2,
    ]
    docs_df = documents(spark, [*rows, (5, long_text)])
    result_df = identify_language(docs_df, model)
    assert_same_rows(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0 AND score <= 1"),
        [
            *((doc_id, "und", False) for doc_id in (1, 2, 3)),
            (None, "bb", True),
            *[(4, "aa", True)] * 2,
            (5, "cc", True),
        ],
    )
    filtered_df = filter_identified_languages(docs_df, model, languages=["aa", "bb"])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(None,), (4,), (4,)])


@pytest.mark.parametrize("quota", [1, 10, 40])
def test_duplicates_do_not_reduce_per_language_sample_size(spark, monkeypatch, quota):
    counts = {"aa": 200, "bb": 60, "cc": 20}
    rows = [
        (sentence(lang, seed), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    vectorize, sampled_rows = identify._vectors, []

    def vectorize_spy(sample_df, *args):
        sampled_rows.extend(sample_df.select("text", "lang").collect())
        return vectorize(sample_df, *args)

    monkeypatch.setattr(identify, "_vectors", vectorize_spy)
    trained_model = train_language_model(
        table(spark, LABELLED, rows + [rows[-1]] * 10_000), max_examples=3 * quota
    )
    assert Counter(row.lang for row in sampled_rows) == {
        lang: min(count, quota) for lang, count in counts.items()
    }
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert (
        identify_language(documents(spark, [(1, sentence("cc", -1))]), trained_model)
        .first()
        .lang_pred
        == "cc"
    )


def test_filters_out_unseen_script(spark, model):
    assert (
        filter_identified_languages(
            documents(spark, [(1, "αβγδεζηθικλμνξοπρστυφχψω")]), model
        ).count()
        == 0
    )


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = train_language_model(table(spark, LABELLED, []))
    docs_df = documents(spark, [(1, "text")])
    assert_same_rows(
        identify_language(docs_df, untrained_model).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert (
        filter_identified_languages(docs_df, untrained_model).count()
        == identify_language(documents(spark, []), model).count()
        == 0
    )


@pytest.mark.parametrize("at_once", [5, 2**19])
def test_ngram_counts_match_python_reference(monkeypatch, at_once):
    monkeypatch.setattr(features, "CHARACTERS_AT_ONCE", at_once)
    texts = ["Abab, 12 ÉÉ!", None, "", "a", "banana  bandana"]
    sparse_counts = features.count_ngrams(pa.array(texts), 3)
    for row_index, text in enumerate(texts):
        normalized = re.sub(r"[^a-zé]+", " ", f" {text or ''} ".lower())
        expected = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(sparse_counts.values[sparse_counts.rows == row_index]) == sorted(
            expected.values()
        )


def test_single_ftrl_step_matches_manual_update_with_l1_sparsity():
    example = Example(np.array([0, 1]), np.array([1.0, 0.1], np.float32), 0)
    weights = Ftrl(learning_rate=2, smoothing=1, l1=0.1, l2=0.25, epochs=1).fit(
        [example], 3, 2
    )
    # The gradient magnitudes are 0.5 and 0.05; only the first exceeds the L1 threshold.
    step = (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25)
    np.testing.assert_allclose(weights, [[step, -step], [0, 0], [0, 0]], rtol=1e-6)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
