"""Rules for text quality: fixed limits first, then boosted trees over document statistics.

The trees learn from labelled documents which statistics mark bad ones. Some
directions are given: more symbols, repeated lines, repeated words, capitals
or exclamation marks never make a text better, whatever the sample suggests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.boosting import fit_trees
from carrel.llm.statistics import COUNTS, FEATURES, count_form, form_features, sample_rows
from carrel.llm.storage import stored

FALLING = {"symbols", "dup_lines", "repeats", "capitals", "exclaims"}


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000, cutoff: float = 0.5) -> DataFrame:
    """Judge every whole text of ``docs (doc_id, text)`` by its statistics.

    ``labels (doc_id, quality)`` holds the examples to learn from; about
    ``sample`` of them are used. Returns doc_id, the counts of
    ``statistics.COUNTS``, base_failed, score and kept. A text fails the base
    rules with fewer than 50 words, or when more than half of its words lie in
    repeated three-word windows. Others are kept if their score, the estimated
    probability of quality 1, reaches ``cutoff``.

    Null texts are empty and fail. Null labels, and labels without a document,
    teach nothing; without any labels the base rules decide alone. Repeated or
    null doc_ids are rows of their own; other columns are ignored.
    """
    counted = stored(count_form(docs), "form")
    examples = (sample_rows(labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality"),
                            sample).join(counted, "doc_id").toPandas())
    x = form_features({c: examples[c].to_numpy() for c in COUNTS})
    trees = fit_trees(x, examples["quality"].to_numpy(np.float64),
                      [-1 if name in FALLING else 0 for name in FEATURES]) if len(examples) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = (trees.margin(form_features({c: batch[c].to_numpy() for c in COUNTS})) if trees
                      else np.full(batch.num_rows, np.inf))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-margin)))],
                                             [*batch.schema.names, "score"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in counted.dtypes)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.mapInArrow(score, f"{kinds}, score double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= cutoff)))
