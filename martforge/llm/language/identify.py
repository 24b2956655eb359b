"""Train a language classifier on labelled documents and apply it to a corpus.

Document frequencies are computed over all labelled documents. The weights and temperature are fitted
on a bounded sample. Model size depends only on the number of languages, so the model is broadcast.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martforge.llm.common.batches import slice_by_bytes, use_small_batches
from martforge.llm.language.features import FEATURES, count_ngrams, tf_idf
from martforge.llm.language.ftrl import Example, Ftrl, fit_temperature, softmax
from martforge.operators.dedup import first_per_key, top_n_per_group

UNDETERMINED = "und"
# Every Nth example is held out from training for temperature calibration.
CALIBRATION_PARTS = 5
_LETTER_PATTERN = r"\p{L}"
_SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Stores the IDF of every feature, but weights only for active features."""

    languages: tuple[str, ...]
    longest_gram: int
    idf: np.ndarray
    active_features: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 3_000,
    longest_gram: int = 3,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    If no rows remain, the model has no languages and predicts ``und`` (undetermined) for every text.

    Args:
        max_examples: Maximum sample size, split evenly across languages with at least one example
            each. Texts are sampled by hash, deduplicated, and used without truncation.
    """
    use_small_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    labelled = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE))
    )
    buckets = _build_sample_hash_histogram(labelled)
    languages = tuple(sorted({bucket.lang for bucket in buckets}))
    idf = _compute_idf(labelled, sum(bucket.rows for bucket in buckets), longest_gram)
    if not languages:
        return LanguageModel(
            (), longest_gram, idf, np.zeros(0, int), np.zeros((0, 0), np.float32), 1.0
        )

    training, calibration = [], []
    for rank, lang, features, values in _vectors(
        _sample_by_language(labelled, buckets, max_examples), idf, longest_gram
    ):
        examples = training if rank % CALIBRATION_PARTS else calibration
        examples.append(Example(features, values, languages.index(lang)))
    weights = learner.fit(training, FEATURES, len(languages))
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration])
    )
    active_features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages,
        longest_gram,
        idf,
        active_features,
        weights[active_features],
        temperature,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on each row's full text.

    Null texts and texts with no letters get ``und`` with score 0. Ties are broken alphabetically.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``."""
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else languages
    return docs.where(
        prediction["lang"].isin(*allowed_languages) & (prediction["score"] >= min_score)
    )


def _compute_idf(labelled: DataFrame, n_docs: int, longest_gram: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                np.add.at(
                    doc_freqs,
                    count_ngrams(batch["text"][row_slice], longest_gram).features,
                    1,
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    features, totals = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(features.to_numpy(), totals.to_numpy(), FEATURES)
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _build_sample_hash_histogram(labelled: DataFrame) -> list[Row]:
    """Count ``rows`` and distinct sampling hashes (``draws``), grouped and sorted by language and hash bit length."""
    buckets = labelled.groupBy("lang", F.length(F.bin("draw")).alias("bits"))
    return sorted(
        buckets.agg(
            F.count("*").alias("rows"), F.count_distinct("draw").alias("draws")
        ).collect()
    )


def _sample_by_language(
    labelled: DataFrame, buckets: list[Row], max_examples: int
) -> DataFrame:
    """Take a stratified sample of the rows with each language's smallest distinct hashes, ranked from 1 in ``place``."""
    quota = max(max_examples // len({bucket.lang for bucket in buckets}), 1)
    # Add buckets until the quota is met. Each roughly doubles the count, so little excess text is shuffled.
    counts, bounds = Counter(), {}
    for bucket in buckets:
        if counts[bucket.lang] < quota:
            counts[bucket.lang] += bucket.draws
            bounds[bucket.lang] = 2**bucket.bits
    upper_bound = F.map_from_arrays(F.lit(list(bounds)), F.lit(list(bounds.values())))[
        F.col("lang")
    ]
    deduplicated = first_per_key(
        labelled.where(F.col("draw") < upper_bound), ["lang", "draw"], "text"
    )
    return top_n_per_group(deduplicated, ["lang"], ["draw"], quota, "place")


def _vectors(sample: DataFrame, idf: np.ndarray, longest_gram: int) -> list[tuple]:
    """Vectorize the sample and collect (rank, language, features, values) tuples in a deterministic order."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                chunk = batch[row_slice]
                matrix = tf_idf(count_ngrams(chunk["text"], longest_gram), idf)
                offsets = np.searchsorted(
                    matrix.rows, np.arange(len(chunk) + 1)
                ).astype(np.int32)
                features = pa.ListArray.from_arrays(
                    offsets, matrix.features.astype(np.int32)
                )
                values = pa.ListArray.from_arrays(offsets, matrix.values)
                yield chunk.select(["place", "lang"]).append_column(
                    "features", features
                ).append_column("values", values)

    table = sample.mapInArrow(
        vectorize, "place int, lang string, features array<int>, values array<float>"
    ).toArrow()
    vectors = (
        (
            rank.as_py(),
            lang.as_py(),
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        for rank, lang, features, values in zip(*table.columns)
    )
    return sorted(vectors, key=lambda vector: vector[:2])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    use_small_batches(docs.sparkSession)
    languages = pa.array(model.languages)
    longest_gram = model.longest_gram
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        (model.idf, model.active_features, model.weights / model.temperature)
    )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        idf, active_features, sparse_weights = broadcast_model.value
        # Map all inactive features to a trailing row of zeros.
        weights = np.pad(sparse_weights, [(0, 1), (0, 0)])
        feature_to_row = np.full(FEATURES, len(active_features), np.int32)
        feature_to_row[active_features] = np.arange(len(active_features))
        for texts in batches:
            logits = np.zeros((len(texts), len(languages)))
            for row_slice in slice_by_bytes(texts):
                matrix = tf_idf(count_ngrams(texts[row_slice], longest_gram), idf)
                offsets = np.searchsorted(
                    matrix.rows, np.arange(row_slice.stop - row_slice.start + 1)
                ).tolist()
                weight_rows = feature_to_row[matrix.features]
                logits[row_slice] = [
                    matrix.values[a:b] @ weights.take(weight_rows[a:b], axis=0)
                    for a, b in pairwise(offsets)
                ]
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            lang = pc.if_else(
                has_letter, languages.take(logits.argmax(axis=1)), UNDETERMINED
            )
            score = pc.if_else(has_letter, softmax(logits).max(axis=1), 0.0)
            yield pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(docs["text"])
