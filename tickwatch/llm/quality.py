"""Score web text quality from a set of trusted documents, without negative labels.

Each text is read once to extract a few surface features. Training and scoring run on the resulting
feature table, which is about 2% of the size of the corpus.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm import positive_unlabelled
from tickwatch.llm.arrays import to_list_array
from tickwatch.llm.documents import select_ids_and_texts, map_texts, anti_join_ids
from tickwatch.llm.text_features import FEATURES, extract_text_features
from tickwatch.llm.texts import split_batches_by_size
from tickwatch.operators.joins import lookup_join
from tickwatch.session import materialize_scratch_table

MIN_SCORE = 0.3

_log = logging.getLogger(__name__)


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        features = to_list_array(extract_text_features(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def extract_document_features(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and the classifier's input array `features` for each row."""
    return map_texts(
        select_ids_and_texts(docs_df),
        _extract_feature_batches,
        "doc_id long, features array<float>",
    )


def score_quality(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    prior: float | None = None,
    l2_penalty: float = 1e-4,
) -> DataFrame:
    """Return `doc_id` and `score`, the probability of being high quality, for each row.

    `trusted_df` lists the `doc_id` of known high-quality documents; null, duplicate and unknown ids
    in it are ignored. The full corpus is the unlabelled set. `prior`, its fraction of high-quality
    documents, is estimated if not given. With no trusted documents, every score is 0.5.

    A score depends only on the text. Null or empty text is scored from an all-zero feature vector.
    Duplicate rows are counted separately, and rows with a null id are also scored. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    positives_df = (
        trusted_df.select("doc_id", F.lit(True).alias("positive")).dropna().distinct()
    )
    examples_df = lookup_join(
        extract_document_features(docs_df), positives_df, ["doc_id"]
    ).fillna({"positive": False})
    examples_df = materialize_scratch_table(examples_df)
    classifier = positive_unlabelled.fit(examples_df, len(FEATURES), l2_penalty, prior)
    _log.info("taking %.1f%% of the corpus to be good", 100 * classifier.prior)
    return examples_df.select(
        "doc_id", classifier.probability(F.col("features")).alias("score")
    )


def drop_low_quality(
    docs_df: DataFrame, trusted_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents scoring below `min_score`. Rows sharing an id are kept or dropped together."""
    return anti_join_ids(
        docs_df, score_quality(docs_df, trusted_df).filter(F.col("score") < min_score)
    )
