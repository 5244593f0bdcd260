"""PII detection and redaction with candidate patterns and gradient-boosted trees.

Formats that can be validated, such as card numbers, are always reported. High-recall patterns generate additional,
overlapping candidate spans. Boosted trees score these by format and context, and a threshold per kind, calibrated on
held-out examples, selects those to redact. The trees are compiled to SQL, so a corpus is processed in one pass without
Python UDFs or a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyweave.llm.pii_candidates import (
    STRICT_PATTERNS,
    CANDIDATE_PATTERNS,
    find_validated_spans,
    describe,
    find_candidate_spans,
)
from tallyweave.llm.spans import let, max_preceding_ends, replace_spans
from tallyweave.plans.workspace import checkpoint

PII_KINDS = (*STRICT_PATTERNS, *CANDIDATE_PATTERNS)

_SPAN_FIELDS = ("start", "end", "kind")
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class PersonalDataModel:
    """PII detector holding the ensemble's margin as SQL over a `features` array, and a margin threshold per kind."""

    margin_sql: str
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.98,
        num_trees: int = 10,
        max_depth: int = 9,
    ) -> "PersonalDataModel":
        """Fit the model on all examples, each a `text` annotated with all of its PII `spans` (`start`, `end`).

        A candidate is positive if more than half of it lies in an annotated span. Three quarters of the texts are used
        for training. On the held-out rest, each kind gets the lowest threshold that reaches `min_precision` with a
        positive margin (probability above 0.5). A kind without such a threshold is never selected; without examples,
        only the validated formats are detected.
        """
        labelled = checkpoint(examples.select("text", "spans")).dropna()
        candidate = col("proposal")

        def has_majority_overlap(span: Column) -> Column:
            overlap = least(span["end"], candidate["end"]) - greatest(
                span["start"], candidate["start"]
            )
            return 2 * overlap > candidate["end"] - candidate["start"]

        candidates = checkpoint(
            labelled.withColumn(
                "proposal", explode(find_candidate_spans(col("text")))
            ).select(
                "proposal.kind",
                describe(candidate).alias("features"),
                exists("spans", has_majority_overlap).cast("double").alias("label"),
                (pmod(xxhash64("text"), lit(4)) == 0).alias("held_out"),
            )
        )
        training = candidates.where("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
        if training.isEmpty():
            return cls("0D", {})
        # Coalesce because every level of every tree takes a pass over the data, with a fixed overhead per partition.
        training = training.coalesce(
            examples.sparkSession.sparkContext.defaultParallelism
        )
        margin_sql = compile_trees(
            GBTClassifier(
                maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, seed=0
            ).fit(training)
        )
        margin_window = Window.partitionBy("kind").orderBy(desc("margin"))
        thresholds = (
            candidates.where("held_out")
            .withColumn(
                "margin",
                expr(f"transform(array(features), features -> {margin_sql})[0]"),
            )
            .groupBy("kind", "margin")
            .agg(F.sum("label").alias("right"), count("*").alias("proposed"))
            .withColumn(
                "precision",
                F.sum("right").over(margin_window)
                / F.sum("proposed").over(margin_window),
            )
            .withColumn(
                "threshold",
                greatest(
                    (col("margin") + lead("margin").over(margin_window)) / 2, lit(0.0)
                ),
            )
            .where((col("precision") >= min_precision) & (col("margin") > 0))
            .groupBy("kind")
            .min("threshold")
        )
        return cls(margin_sql, dict(sorted(thresholds.collect())))

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace a `spans` column with the detected PII spans (`start`, `end`, `kind`), ordered by start.

        Validated spans are always included, even if they overlap. A selected candidate is included unless it is fully
        contained in an earlier or a validated span. Each row is scanned independently and in full, regardless of its
        id; a null or empty text has no spans. Spans with the same start are ordered longest first, then by their
        kind's position in `PII_KINDS`. Empty input returns no rows.
        """
        text = coalesce(text_col, lit(""))
        thresholds = lit(
            [self.thresholds.get(kind, float("inf")) for kind in CANDIDATE_PATTERNS]
        )

        def apply_threshold(span: Column, margin: Column) -> Column:
            return when(
                margin
                >= thresholds[
                    array_position(lit(list(CANDIDATE_PATTERNS)), span["kind"]) - 1
                ],
                span,
            )

        margins = expr(f"transform(_features, features -> {self.margin_sql})")
        selected = array_compact(zip_with("_proposals", margins, apply_threshold))
        return (
            docs.withColumn("_proposals", find_candidate_spans(text))
            .withColumn("_features", transform("_proposals", describe))
            .withColumn(
                "spans",
                _drop_nested_spans(concat(find_validated_spans(text), selected)),
            )
            .drop("_proposals", "_features")
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run `find` and replace each group of overlapping spans in the text with a placeholder such as `[EMAIL]`.

        Offsets in `spans` still refer to the original text. Texts without spans, including nulls, are unchanged.
        """
        redacted = replace_spans(
            col(text_col),
            col("spans"),
            lambda span: format_string("[%s]", upper(span["kind"])),
        )
        return self.find(docs, text_col).withColumn(text_col, redacted)


def compile_trees(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the model's trees to a SQL expression over a `features` array."""

    def compile_node(nodes: Iterator[tuple[str, str, str]]) -> str:
        feature, threshold, leaf = next(nodes)
        return (
            f"{leaf}D"
            if leaf
            else f"if(features[{feature}] <= {threshold}D, {compile_node(nodes)}, {compile_node(nodes)})"
        )

    nodes = iter(_TREE_NODE_PATTERN.findall(model.toDebugString))
    return " + ".join(
        f"{weight}D * {compile_node(nodes)}" for weight in model.treeWeights
    )


def format_spans(spans: Column, kinds: tuple[str, ...] = PII_KINDS) -> Column:
    """Format spans of the given kinds as comma-separated `kind:start:end`, in `kinds` order and then by start."""
    by_kind = transform(
        lit(list(kinds)),
        lambda kind: F.filter(spans, lambda span: span["kind"] == kind),
    )
    formatted = transform(
        flatten(by_kind),
        lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return concat_ws(",", formatted)


def _drop_nested_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        rank = array_position(lit(list(PII_KINDS)), span["kind"])
        start, end, kind = (span[field].alias(field) for field in _SPAN_FIELDS)
        return struct(start, -span["end"], rank, end, kind)

    def filter_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["kind"].isin(*STRICT_PATTERNS)
            | (span["end"] > max_ends[i]),
        )

    filtered_spans = let(
        sort_array(transform(spans, sort_key)),
        lambda sorted_spans: let(
            max_preceding_ends(sorted_spans),
            lambda max_ends: filter_nested(sorted_spans, max_ends),
        ),
    )
    return transform(
        filtered_spans,
        lambda span: struct(*(span[field].alias(field) for field in _SPAN_FIELDS)),
    )
