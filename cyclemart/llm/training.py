"""Selection and sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, struct

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.corpus import keyed_texts, split_by_findings, join_texts
from cyclemart.llm.tasks import Materializer


def labelled_keys(
    docs: DataFrame, labels: DataFrame, materializer: Materializer
) -> DataFrame:
    """Materialize the ``row_key``, ``label``, ``size`` and ``place`` of each distinct labelled text.

    ``place`` is the text hash, used as a pseudorandom sort key. ``labels`` has ``doc_id`` and ``label``
    columns. Labels other than 0 and 1 are ignored, as are ids with conflicting labels. Texts are
    deduplicated so that none is overweighted, and take the majority label of their duplicates.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*alias_columns(label=F.min("label"), other=F.max("label")))
        .filter("label = other")
    )
    consistent_labels = materializer(
        consistent_labels.select(struct("doc_id").alias("row_key"), "label")
    )

    candidate_docs = keyed_texts(split_by_findings(docs, consistent_labels)[0])
    keys = candidate_docs.select(
        "row_key", "row_key.doc_id", octet_length("text").alias("size")
    )
    labelled = keys.join(consistent_labels.select("row_key.doc_id", "label"), "doc_id")
    aggregates = alias_columns(
        row_key=F.min("row_key"),
        label=(avg("label") >= 0.5).cast("int"),
        size=F.min("size"),
    )
    return materializer(
        labelled.groupBy(col("row_key.text_hash").alias("place")).agg(*aggregates)
    )


def bounded_sample(keys: DataFrame, max_documents: int, max_bytes: int) -> DataFrame:
    """Sample ``keys`` in ``place`` order until either limit is reached, skipping texts larger than ``max_bytes``."""
    eligible = keys.filter(col("size") <= max_bytes)
    candidates = (
        eligible.select("place", "size")
        .orderBy("place")
        .limit(max_documents)
        .toArrow()
        .sort_by("place")
    )
    sort_keys = candidates["place"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return eligible.filter(
        col("place") <= int(sort_keys[-1]) if len(sort_keys) else lit(False)
    )


def labelled_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join rows from ``labelled_keys`` to their documents, replacing ``row_key`` with ``text``."""
    return join_texts(docs, keys).dropDuplicates(["row_key"]).drop("row_key")
