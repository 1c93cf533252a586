"""Detect and redact PII using gradient-boosted trees over candidate spans.

Matches of a few strict formats are always treated as PII. Loose generators produce many more candidates, which
the trees score by format and context. A threshold per kind, calibrated on held-out examples, selects the spans
to redact. The trees are trained with MLlib and compiled to a SQL expression, so a corpus is redacted in a single
scan, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import let, prefix_scan
from starmart.llm.corpus import select_id_and_text, text_or_empty
from starmart.llm.pii_candidates import (
    STRICT_GENERATORS,
    PII_KINDS,
    LOOSE_GENERATORS,
    extract_span_features,
    may_have_spans,
    generate_candidates,
)
from starmart.sources.scratch import materialize

# A fixed-width encoding allows constant-time access by code point offset. Prepending a BOM stops the decoder
# from stripping a leading U+FEFF that belongs to the text.
_FIXED_WIDTH = "UTF-32"
_WIDTH = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """A tree ensemble compiled to SQL, with a decision threshold per PII kind.

    ``margin_sql`` sums the tree outputs for ``span.features``. A margin at or above the threshold indicates PII.
    """

    margin_sql: str
    thresholds: Mapping[str, float]


def train_span_classifier(
    examples: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 16,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
) -> SpanClassifier:
    """Train on up to ``max_examples`` rows of short ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it overlaps a ground-truth span of the same kind. A quarter of the texts is held
    out to choose the lowest-cost threshold per kind, where a false negative costs ``false_negative_cost`` times
    as much as a false positive. A kind with no held-out candidates is never predicted.
    """
    text = F.col("text")
    sample = (
        examples.select(text_or_empty("text").alias("text"), "spans")
        .orderBy(F.xxhash64(text))
        .limit(max_examples)
    )
    candidates = materialize(sample).select(
        "*", F.explode(generate_candidates(text, LOOSE_GENERATORS)).alias("found")
    )
    candidate = F.col("found")

    def overlaps(span: Column) -> Column:
        return (
            (span["kind"] == candidate["kind"])
            & (span["start"] < candidate["end"])
            & (candidate["start"] < span["end"])
        )

    labelled = materialize(
        candidates.select(
            candidate["kind"].alias("kind"),
            F.struct(extract_span_features(candidate).alias("features")).alias("span"),
            F.coalesce(F.exists("spans", overlaps), F.lit(False))
            .cast("double")
            .alias("label"),
            (F.pmod(F.xxhash64(text), F.lit(4)) == 0).alias("held_out"),
        )
    )
    training = labelled.filter(~F.col("held_out")).withColumn(
        "features", array_to_vector(F.col("span.features"))
    )
    if training.isEmpty():
        return SpanClassifier("0D", {})
    model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=3,
        seed=1,
    ).fit(training)
    tree_exprs = (
        _tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    margin_sql = " + ".join(
        f"{weight}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs)
    )
    held_out = labelled.filter("held_out").select(
        "kind", "label", F.expr(margin_sql).alias("margin")
    )
    return SpanClassifier(
        margin_sql, _calibrate_thresholds(held_out, false_negative_cost)
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` sorted by start offset, and the ``redacted`` text for each input row.

    Each span has a ``kind``, ``start`` and ``end`` (code point offsets, end exclusive) and a ``certain`` flag for
    strict-format matches, which are always kept. A predicted span is dropped if it is fully contained in another;
    for identical ranges, the more confident span is kept. Overlapping spans are replaced by one placeholder for
    the first span's kind, such as ``[EMAIL]``. Null text is treated as empty. Duplicate rows and null ids are
    preserved, and empty input returns no rows.
    """
    text = F.col("text")
    texts = select_id_and_text(docs, id_column, text_column)
    featurized = F.transform(
        generate_candidates(text, LOOSE_GENERATORS),
        lambda span: span.withField("features", extract_span_features(span)),
    )
    candidates = F.struct(
        generate_candidates(text, STRICT_GENERATORS).alias("certain"),
        featurized.alias("possible"),
    )
    with_candidates = texts.select(
        "*", F.inline_outer(F.when(may_have_spans(text), F.array(candidates)))
    )

    thresholds_sql = ", ".join(
        f"'{kind}', double('{classifier.thresholds.get(kind, 'inf')}')"
        for kind in PII_KINDS
    )
    surplus = F.expr(
        f"transform(possible, span -> {classifier.margin_sql} - map({thresholds_sql})[span.kind])"
    )
    predicted_spans = F.filter(
        F.zip_with("possible", surplus, _to_sortable_span),
        lambda span: span["doubt"] <= 0,
    )
    strict_spans = F.transform(
        "certain", lambda span: _to_sortable_span(span, F.lit(float("inf")))
    )
    spans = let(
        F.sort_array(F.coalesce(F.concat(strict_spans, predicted_spans), F.array())),
        _drop_nested_spans,
    )
    detections = with_candidates.select(
        "doc_id", "text", F.explode(F.array(spans)).alias("spans")
    )
    redacted = F.when(F.size("spans") == 0, text).otherwise(
        _redact_spans(text, F.col("spans"))
    )
    return detections.select("doc_id", "spans", redacted.alias("redacted"))


def _tree_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of an MLlib tree's debug string to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_sql(lines)
    _ = next(lines)
    right_sql = _tree_sql(lines)
    return f"if(span.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _calibrate_thresholds(
    held_out: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the lowest-cost threshold per kind, midway between the last accepted margin and the next lower one."""
    gains = held_out.groupBy("kind", "margin").agg(
        F.sum(F.col("label") * (false_negative_cost + 1) - 1).alias("gain")
    )
    margin_window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    next_margin = F.coalesce(
        F.lead("margin").over(margin_window), F.least("margin", F.lit(0.0))
    )
    thresholds = gains.withColumn(
        "cut",
        F.struct(
            F.sum("gain").over(margin_window), (F.col("margin") + next_margin) / 2
        ),
    )
    return {
        kind: threshold
        for kind, (gain, threshold) in thresholds.groupBy("kind")
        .agg(F.max("cut"))
        .collect()
        if gain > 0
    }


def _to_sortable_span(span: Column, surplus: Column) -> Column:
    """Build a span struct that sorts by start, then by descending length and ``surplus`` (margin minus threshold)."""
    sort_keys = [
        span["start"].alias("start"),
        (-span["end"]).alias("shortness"),
        (-surplus).alias("doubt"),
    ]
    return F.struct(*sort_keys, span["kind"].alias("kind"), span["end"].alias("end"))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def to_output_span(span: Column, max_end: Column) -> Column:
        is_strict = span["doubt"] == float("-inf")
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.when(
            is_strict | (span["end"] > max_end),
            F.struct(*fields, is_strict.alias("certain")),
        )

    return F.filter(
        F.zip_with(spans, _running_max_ends(spans), to_output_span),
        lambda span: span.isNotNull(),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact_encoded(encoded: Column) -> Column:
        def render_segment(span: Column, max_end: Column) -> Column:
            gap_end = F.coalesce(span["start"] * _WIDTH, F.octet_length(encoded))
            gap_bytes = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substring(encoded, max_end * _WIDTH + 1, gap_end - max_end * _WIDTH),
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                gap_end >= max_end * _WIDTH,
                F.concat_ws("", F.decode(gap_bytes, _FIXED_WIDTH), placeholder),
            )

        return F.array_join(
            F.zip_with(spans, _running_max_ends(spans), render_segment), ""
        )

    return let(F.encode(text, _FIXED_WIDTH), redact_encoded)
