"""Apply quality rules as a short-circuiting filter cascade.

Each rule's cost and rejection rate are estimated on a sample. Rules then run in descending order of
rejections per second, each on the documents that passed all earlier rules. The order affects the
cost and which rule is reported for a document that fails several, but never whether it is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.llm.corpus import (
    iter_text_chunks,
    sample_for_tuning,
    select_texts,
    with_text_columns,
)
from entrepot.llm.text_measures import Measures

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class QualityRule:
    """A named rule. ``rejects`` maps a batch's text metrics to a mask of the texts that fail."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and CPU seconds per document, measured on a sample."""

    rule: QualityRule
    selectivity: float
    cost: float

    @property
    def rejections_per_second(self) -> float:
        return self.selectivity / max(self.cost, 1e-12)


# Based on the heuristics of Rae et al. (2021), relaxed to suit non-English text.
QUALITY_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 20),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
    ),
    QualityRule(
        "repeated_lines", lambda m: 100 * m["dup_line_bytes"] > 30 * m["line_bytes"]
    ),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letters"] < 50 * m["word_chars"]),
    QualityRule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and return estimates in execution order.

    Metrics in ``report`` are computed for every document anyway, so rule costs exclude them.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            base_measures, _ = _compute_measures(texts, report)
            for rule_index, rule in enumerate(rules):
                measures = base_measures.of(np.ones(len(texts), bool))
                start_time = time.process_time()
                n_rejected = np.count_nonzero(rule.rejects(measures))
                stats = [
                    rule_index,
                    len(texts),
                    n_rejected,
                    time.process_time() - start_time,
                ]
                yield pa.record_batch(
                    [[value] for value in stats], ["rule", "n", "rejected", "seconds"]
                )

    profile_df = sample_for_tuning(select_texts(docs), sample_rows).mapInArrow(
        profile_rules, "rule long, n long, rejected long, seconds double"
    )
    mean_exprs = [F.sum(column) / F.sum("n") for column in ("rejected", "seconds")]
    stats_by_rule = {
        rule_index: stats
        for rule_index, *stats in profile_df.groupBy("rule").agg(*mean_exprs).collect()
    }
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics in ``report``, a ``kept`` flag, and the first failed rule as ``rejected_by``.

    All metrics are 0 for null or empty text, so the default rules reject it as too short.
    """
    cascade = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_rows)
    ]

    def apply_rules(texts: pa.Array) -> dict[str, np.ndarray]:
        measures, report_columns = _compute_measures(texts, report)
        keep_mask = np.ones(len(texts), bool)
        rejected_by = np.full(len(texts), None)
        for rule in cascade:
            failed_mask = rule.rejects(measures)
            rejected_indices = np.flatnonzero(keep_mask)[failed_mask]
            keep_mask[rejected_indices], rejected_by[rejected_indices] = (
                False,
                rule.name,
            )
            if not keep_mask.any():
                break
            measures = measures.of(~failed_mask)
        return {**report_columns, "kept": keep_mask, "rejected_by": rejected_by}

    schema_fields = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_text_columns(docs, apply_rules, ", ".join(schema_fields))


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule, unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        evaluate_quality(nested_df, rules, sample_rows=sample_rows)
        .filter("kept")
        .select("row.*")
    )


def _compute_measures(
    texts: pa.Array, names: Sequence[str]
) -> tuple[Measures, dict[str, np.ndarray]]:
    measures = Measures(texts)
    return measures, {name: measures[name] for name in names}
