"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword, and one logistic classifier over hashed byte n-grams predicts each of its
bits. A text gets the language whose codeword has the lowest loss under the classifiers' margins, each bit
weighted by its accuracy on that language (loss-weighted decoding; Escalera et al., 2010). Codewords differ
in half their bits, so a few classifier errors are corrected. If a second codeword scores nearly as well, as for
a bilingual text, the prediction is flagged as ambiguous.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import literal_map
from starmart.llm.corpus import ship_library, text_or_empty
from starmart.llm.words import chunk_by_size, offsets, places, chunk_texts, utf8_bytes

UNDETERMINED = "und"

_NGRAM_BYTES = (1, 2, 3, 4)
_FEATURE_BITS = 18
# Lowercases ASCII letters and maps all other ASCII characters to a space.
_LETTER_TABLE = bytes(
    value if value > 127 or chr(value).isalpha() else 32 for value in range(256)
).lower()
# Texts are scored in windows with bounded margins, so one distinctive passage cannot dominate the prediction.
_WINDOW_BYTES = 128
_CONFIDENT_MARGIN = 3.0
# Added to a window's length when averaging its weights into a margin, so short windows get lower confidence.
_SMOOTHING_BYTES = 16
_SCORING_BATCH_SIZE = 1 << 17

# Each sampled document yields one excerpt of each length (in characters), so training covers short texts too.
_EXCERPT_LENGTHS = (6, 10, 16, 24, 40, 64, 100, 160)
_MAX_LANGUAGES = 512
_SAMPLING_BUCKETS = 1 << 52
_EPOCHS = 3
_LEARNING_RATE = 1.0
_MINIBATCH_SIZE = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with -1/1 codewords, decoding weights per language and bit, and weights per n-gram hash and bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    decoding_weights: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        is_classifiable = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = is_classifiable & bool(self.languages)
        margins = _compute_margins(texts, self.weights)
        positive_weights, negative_weights = (
            self.decoding_weights * (self.codewords == bit) for bit in (1, -1)
        )
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        # Pad with two zero columns so the top two scores exist even with fewer than two languages.
        probabilities = np.pad(odds / odds.sum(axis=1, keepdims=True), [(0, 0), (0, 2)])
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        label_indices = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        columns = [
            labels,
            np.where(is_classifiable, best, 0.0),
            is_classifiable & (best - second_best < min_lead),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def train_language_model(
    docs: DataFrame,
    sample_documents: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a classifier for ``label_column`` on a class-balanced sample of about ``sample_documents`` documents.

    Rows with no label or no letters are ignored. The id only determines which rows are sampled, and
    duplicate rows count once. With no training data, the model predicts every text as undetermined.
    """
    spark = docs.sparkSession
    ship_library(spark)
    label = F.col(label_column).cast("string")
    text = text_or_empty(text_column)
    bucket = F.pmod(F.xxhash64(id_column, text), F.lit(_SAMPLING_BUCKETS))
    labelled = docs.filter(label.isNotNull() & text.rlike(r"\p{L}"))
    labelled = labelled.select(
        label.alias("lang"), text.alias("text"), bucket.alias("lot")
    )
    label_stats = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("lot"), F.min("lot"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(label_stats) > _MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {_MAX_LANGUAGES} values")
    languages = tuple(sorted(name for name, _, _ in label_stats))
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codebook,
            np.ones(codebook.shape),
            np.zeros((1 << _FEATURE_BITS, 0), np.float32),
        )

    docs_per_language = sample_documents / len(languages)
    bucket_cutoffs = {
        name: max(
            int(min(docs_per_language / count, 1) * _SAMPLING_BUCKETS), min_bucket
        )
        for name, count, min_bucket in label_stats
    }
    sampled = labelled.filter(
        F.col("lot") <= literal_map(bucket_cutoffs)[F.col("lang")]
    )
    excerpts = sampled.mapInArrow(
        _sample_excerpts, "lang string, text string"
    ).distinct()
    examples = (
        excerpts.withColumn("lot", F.xxhash64("lang", "text"))
        .toArrow()
        .sort_by("lot")
        .combine_chunks()
    )
    classes = pc.index_in(examples["lang"], value_set=pa.array(languages)).to_numpy()
    n_holdout = len(examples) // 5
    broadcast_training_data = spark.sparkContext.broadcast(
        (examples["text"][n_holdout:], codebook[classes[n_holdout:]])
    )

    def fit_classifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, targets = broadcast_training_data.value
        for batch in batches:
            fitted_weights = [
                _fit_bit_classifier(texts, targets[:, bit]).tobytes()
                for bit in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                {"id": batch["id"], "weights": pa.array(fitted_weights, pa.binary())}
            )

    classifiers = spark.range(
        codebook.shape[1], numPartitions=codebook.shape[1]
    ).mapInArrow(fit_classifiers, "id long, weights binary")
    weights = np.stack(
        [
            np.frombuffer(row.weights, np.float32)
            for row in sorted(classifiers.collect())
        ],
        axis=1,
    )
    broadcast_training_data.destroy()
    is_correct = (
        _compute_margins(examples["text"][:n_holdout], weights)
        * codebook[classes[:n_holdout]]
        > 0
    )
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, classes[:n_holdout], is_correct)
    return LanguageModel(
        languages,
        codebook,
        correct_counts / correct_counts.mean(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag for each input row.

    The prediction depends only on the row's full text. It is ambiguous if it exceeds the second-best score
    by less than ``min_lead``; ties are broken by language name. A text that is null or has no letters gets
    ``und`` with score 0. Duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    predicted = _predict_language(docs, model, min_lead, text_column).alias("predicted")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), predicted).select(
        "doc_id", "predicted.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_lead: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows unambiguously in one of ``languages`` (by default, any the model was trained on), with all columns."""
    rows = docs.select(
        F.struct("*").alias("row"),
        _predict_language(docs, model, min_lead, text_column).alias("predicted"),
    )
    is_target_language = F.col("predicted.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return rows.filter(
        is_target_language
        & (F.col("predicted.score") > 0)
        & ~F.col("predicted.ambiguous")
    ).select("row.*")


def codewords(n_classes: int) -> np.ndarray:
    """Return rows of a Hadamard matrix without redundant columns. Any two differ in about half their bits."""
    if n_classes <= 4:
        # With this few languages, an exhaustive code of all binary splits is cheap enough.
        bits = (
            np.arange(1, 1 << max(n_classes - 1, 0)) >> np.arange(n_classes)[:, None]
            & 1
        )
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 1 << (n_classes - 1).bit_length())
                & np.arange(n_classes)[:, None]
            )
            & 1
        )
    return 2 * bits.astype(np.int8) - 1


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_lead: float, text_column: str
) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[chunk], min_lead)
                for chunk in chunk_texts(texts)
            ]
        )

    # Marked nondeterministic so the optimizer does not duplicate the UDF call for each field reference.
    return F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
        text_or_empty(text_column)
    )


def _sample_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample excerpts from each text at random offsets, seeded by the text so the result is deterministic."""
    for batch in batches:
        excerpts = []
        for text in map(str, batch["text"]):
            start_fractions = np.random.default_rng(zlib.crc32(text.encode())).random(
                len(_EXCERPT_LENGTHS)
            )
            for fraction, length in zip(start_fractions, _EXCERPT_LENGTHS):
                start = int(fraction * max(len(text) - length, 0))
                excerpts.append(text[start : start + length])
        languages = batch["lang"].take(
            np.arange(len(batch)).repeat(len(_EXCERPT_LENGTHS))
        )
        yield pa.record_batch(
            {"lang": languages, "text": pa.array(excerpts, pa.string())}
        )


def _extract_byte_quadgrams(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each byte of the lowercased texts, and the offsets of the text boundaries."""
    data, bounds = utf8_bytes(pc.utf8_lower(texts), terminator="   ")
    return (
        np.ndarray(
            len(data),
            ">u4",
            b"   " + data.tobytes().translate(_LETTER_TABLE),
            strides=(1,),
        ),
        bounds,
    )


def _hash_ngram_features(quadgrams: np.ndarray) -> np.ndarray:
    """Hash the n-gram ending at each byte, one row per length. All-space n-grams hash to 0, which has no weight."""
    quadgrams = quadgrams.astype(np.uint32) ^ np.uint32(0x20202020)
    rows = []
    for length in _NGRAM_BYTES:
        ngrams = quadgrams & np.uint32((1 << 8 * length) - 1)
        rows.append(
            ngrams * np.uint32(pow(0x9E3779B1, length, 1 << 32)) >> 32 - _FEATURE_BITS
        )
    return np.stack(rows)


def _compute_margins(
    texts: pa.Array | pa.ChunkedArray, weights: np.ndarray
) -> np.ndarray:
    """Compute the margin for each text and bit as the length-weighted mean over the text's windows."""
    quadgrams, bounds = _extract_byte_quadgrams(texts)
    window_counts = -(-np.diff(bounds) // _WINDOW_BYTES)
    window_bounds = np.append(
        np.repeat(bounds[:-1], window_counts) + places(window_counts) * _WINDOW_BYTES,
        len(quadgrams),
    )
    sums = np.zeros((len(window_bounds) - 1, weights.shape[1]))
    lengths = np.diff(window_bounds)[:, None]
    for chunk in chunk_by_size(np.diff(window_bounds), _SCORING_BATCH_SIZE):
        start, end = window_bounds[chunk.start], window_bounds[chunk.stop]
        byte_scores = sum(
            weights.take(row, axis=0)
            for row in _hash_ngram_features(quadgrams[start:end])
        )
        sums[chunk] = np.add.reduceat(byte_scores, window_bounds[chunk] - start)
    weighted_margins = (
        _CONFIDENT_MARGIN
        * np.tanh(sums / (lengths + _SMOOTHING_BYTES) / _CONFIDENT_MARGIN)
        * lengths
    )
    return (
        np.add.reduceat(weighted_margins, offsets(window_counts)[:-1])
        / np.diff(bounds)[:, None]
    )


def _fit_bit_classifier(texts: pa.ChunkedArray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression for one codeword bit using AdaGrad."""
    weights = np.zeros(1 << _FEATURE_BITS)
    squared_grad_sums = np.full(1 << _FEATURE_BITS, 1e-4)
    for start in [*range(0, len(targets), _MINIBATCH_SIZE)] * _EPOCHS:
        quadgrams, bounds = _extract_byte_quadgrams(
            texts[start : start + _MINIBATCH_SIZE]
        )
        features = _hash_ngram_features(quadgrams)
        lengths = np.diff(bounds)
        batch_targets = targets[start : start + _MINIBATCH_SIZE]
        margins = np.add.reduceat(weights[features].sum(axis=0), bounds[:-1]) / (
            lengths + _SMOOTHING_BYTES
        )
        byte_gradients = np.repeat(
            batch_targets
            * np.exp(-np.logaddexp(0, batch_targets * margins))
            / (lengths + _SMOOTHING_BYTES),
            lengths,
        )
        gradient = np.bincount(
            features.ravel(), np.tile(byte_gradients, len(features)), len(weights)
        )
        active_features = np.flatnonzero(gradient[1:]) + 1
        squared_grad_sums[active_features] += gradient[active_features] ** 2
        weights[active_features] += (
            _LEARNING_RATE
            * gradient[active_features]
            / np.sqrt(squared_grad_sums[active_features])
        )
    return weights.astype(np.float32)
