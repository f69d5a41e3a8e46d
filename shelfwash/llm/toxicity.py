"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Training first fits a lexicon of words and stems associated with toxic texts. Scoring a text with a
lexicon fitted on that same text would leak its label, so training features are computed
out-of-fold. Calibration uses a separate split that the trees were not trained on.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    col,
    count_distinct,
    count_if,
    crc32,
    desc,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from shelfwash.llm.corpus import select_id_and_text, text_or_empty
from shelfwash.llm.expressions import unwrap_row, wrap_row
from shelfwash.llm.minhash import compute_shingle_sets
from shelfwash.llm.tasks import (
    Batches,
    map_batches,
    prepare_workers,
    find_run_boundaries,
    slice_by_text_bytes,
)
from shelfwash.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    compute_dense_features,
    extract_term_hashes,
)
from shelfwash.llm.words import Words
from shelfwash.operators.joins import lookup_join
from shelfwash.workspace import materialize

THRESHOLD = 0.5
NUM_FOLDS = 5
CALIBRATION_FRACTION = 0.25

# Smoothing prior: the pseudo-count of non-toxic texts added to each term. A term enters the
# lexicon only if its smoothed toxic rate exceeds 0.5.
PRIOR_CLEAN_TEXTS = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and the size limit for the labelled training sample."""

    most_documents: int = 40_000
    most_terms: int = 50_000
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Always predicts `base_rate` if trained on fewer than two classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the text as a whole is toxic.

        Every row is scored from its text alone, without a shuffle. Null text is treated as empty.
        """
        return unwrap_row(self._scored(documents), "score")

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Return the documents that score below `THRESHOLD`, with only their original columns."""
        return unwrap_row(self._scored(documents).filter(col("score") < THRESHOLD))

    def _scored(self, documents: DataFrame) -> DataFrame:
        row = wrap_row()
        if not self.trees:
            return documents.select(row, lit(self.base_rate).alias("score"))
        features = _feature_vector(text_or_empty(), lit(NUM_FOLDS), self.lexicon)
        return self.calibration.transform(
            _predict_raw_scores(self.trees, documents.select(row, features))
        )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Null labels and ids are skipped, and a document with both labels is treated as toxic. Exact and
    near duplicates count as one text, so a heavily duplicated text cannot skew the lexicon.
    """
    prepare_workers(documents.sparkSession)
    texts = materialize(
        _sample_training_texts(documents, labels, config.most_documents)
    )
    base_rate, num_classes = texts.agg(
        avg("label"), count_distinct(when(~col("calibrates"), col("label")))
    ).first()
    if num_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    lexicon = _fit_lexicon(texts, config.most_terms)
    features = _feature_vector(col("text"), col("fold"), lexicon)
    examples = materialize(texts.select("label", "calibrates", features))
    gbt_model = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=2,
        maxBins=256,
        checkpointInterval=-1,
        seed=0,
    ).fit(examples.filter("NOT calibrates"))
    # Anchor points at (0, 0) and (1, 1) keep the curve stable when the calibration set is small.
    anchors = documents.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id)", "double(id)"
    )
    raw_scores = (
        _predict_raw_scores(gbt_model, examples.filter("calibrates"))
        .select("label", "vote")
        .union(anchors)
    )
    calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        raw_scores
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("double").alias("label"))
    )
    # Pre-filter so the task that applies the limit does not receive a full top-N per partition.
    bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sample = materialize(
        valid_labels.filter(bucket < 2 * max_docs)
        .orderBy(bucket, "doc_id")
        .limit(max_docs)
    )
    minhash_udf = arrow_udf(_min_shingle_hashes, "long")
    return (
        lookup_join(select_id_and_text(documents), sample, "doc_id")
        .groupBy(minhash_udf("text").alias("family"), "label")
        .agg(F.min("text").alias("text"))
        .select(
            "text",
            "label",
            pmod("family", lit(NUM_FOLDS)).alias("fold"),
            (pmod(F.hash("family"), lit(100)) < 100 * CALIBRATION_FRACTION).alias(
                "calibrates"
            ),
        )
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    """Return the minimum shingle hash of each text, which most of its near duplicates share."""
    batches = slice_by_text_bytes([pa.record_batch({"text": texts})])
    min_hashes = (
        shingles[:1].sum()
        for batch in batches
        for shingles in compute_shingle_sets(batch["text"], 4)
    )
    return pa.array(np.fromiter(min_hashes, np.uint64).view(np.int64))


def _fit_lexicon(texts: DataFrame, max_terms: int) -> Lexicon:
    """Fit term weights. Version `k` excludes fold `k`, and the last version uses all folds."""
    occurrences = map_batches(
        texts, _extract_distinct_terms, "term long, fold long, label double"
    )

    def term_weight(excluded_fold: int) -> Column:
        is_included = col("fold") != excluded_fold
        toxic_count = count_if(is_included & (col("label") == 1))
        toxic_rate = toxic_count / (count_if(is_included) + PRIOR_CLEAN_TEXTS)
        return greatest(log(toxic_rate / (1 - toxic_rate)), lit(0.0))

    entries = (
        occurrences.groupBy("term")
        .agg(array(*map(term_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(desc(array_max("weights")), "term")
        .take(max_terms)
    )
    terms = np.array([entry.term for entry in entries], np.int64).view(np.uint64)
    weights = np.array([entry.weights for entry in entries]).reshape(-1, NUM_FOLDS + 1)
    return Lexicon(np.sort(terms), weights[terms.argsort()])


def _extract_distinct_terms(batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        words = Words.alphanumeric(batch["text"])
        terms = np.concatenate(extract_term_hashes(words)).reshape(
            -1, max(len(words.starts), 1)
        )
        sorted_terms = (
            np.sort(part, None) for part in np.split(terms, words.offsets[1:-1], axis=1)
        )
        distinct = [part[find_run_boundaries(part)[:-1]] for part in sorted_terms]
        text_idx = np.repeat(np.arange(len(batch)), [len(part) for part in distinct])
        occurrences = batch.select(["fold", "label"]).take(text_idx)
        yield occurrences.add_column(
            0, "term", pa.array(np.concatenate(distinct).view(np.int64))
        )


def _feature_vector(text: Column, version: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        batches = slice_by_text_bytes(
            [pa.record_batch({"text": texts, "version": versions})]
        )
        parts = [
            compute_dense_features(batch["text"], lexicon, batch["version"].to_numpy())
            for batch in batches
        ]
        values = np.concatenate([[], *parts], axis=None)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES), values
        )

    return array_to_vector(toxicity_features(text, version)).alias("features")


def _predict_raw_scores(
    gbt_model: GBTClassificationModel, examples: DataFrame
) -> DataFrame:
    return gbt_model.transform(examples).withColumn(
        "vote", vector_to_array("probability")[1]
    )
