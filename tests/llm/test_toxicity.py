"""Toxicity classifier tests. All abusive text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwash.llm import queries
from shelfwash.llm.toxicity import TrainingConfig, fit_toxicity_model
from shelfwash.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    compute_dense_features,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import get_dataset_dir, connect_duckdb, create_df

LABEL_SCHEMA = "doc_id long, toxic int"


def test_dense_features_capture_insults_targeting_and_obfuscation():
    texts = [
        "You are an IDIOT!!",
        "idiot a b c d e f you",
        "you",
        "idiot",
        "id1ot, f*ck 3a",
        "",
    ]
    empty_lexicon = Lexicon(np.array([], np.uint64), np.zeros((0, 1)))
    values = compute_dense_features(
        pa.array(texts), empty_lexicon, np.zeros(len(texts), int)
    )
    features = dict(zip(FEATURE_NAMES, values.T.tolist(), strict=True))
    assert features["insult_density"] == [1 / 4, 1 / 8, 0, 1, 0, 0]
    assert features["aimed_at_reader"] == [1, 0, 0, 0, 0, 0]
    assert features["capital_rate"] == [6 / 18, 0, 0, 0, 0, 0]
    assert features["exclamation_rate"] == [2 / 18, 0, 0, 0, 0, 0]
    assert features["obfuscation_rate"] == [0, 0, 0, 0, 2 / 14, 0]


def test_learns_novel_toxic_terms_and_scores_edge_case_documents(spark):
    def make_text(n: int) -> str:
        return generate_text(20 + n % 50, n, 300) + f" grobnak{n} grobnak{n + 1}" * (
            n % 4 == 0
        )

    rows = [(n, make_text(n)) for n in range(100, 500)]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 400)]
    labels += [
        (100, 1),
        (100, 0),
        (None, 1),
        (401, None),
        (1, 0),
        (2, 0),
        (6, 0),
        (999, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_DOCUMENTS)
    model = fit_toxicity_model(
        docs_df,
        create_df(spark, labels, LABEL_SCHEMA),
        TrainingConfig(most_documents=250, trees=3),
    )

    scored_df = model.with_scores(docs_df)
    assert scored_df.columns == docs_df.columns == model.drop_toxic(docs_df).columns
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert sorted(n for n, score in scores if score >= 0.5) == list(range(100, 500, 4))
    assert model.drop_toxic(docs_df).count() == docs_df.count() - 100
    assert model.with_scores(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(4, 0), (6, 0)], 0), ([(4, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_label_classes(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:-1])
    model = fit_toxicity_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert {row.score for row in model.with_scores(docs_df).collect()} == {score}


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark):
    """Recall excludes low-quality documents: some are labelled toxic but no longer contain abuse."""
    data_dir = get_dataset_dir("sf0.1")
    labels = connect_duckdb(data_dir).sql("SELECT doc_id, [toxic, quality] FROM labels")
    ground_truth = dict(labels.fetchall())
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    toxic, quality, predicted, score = np.array(
        [
            (*ground_truth[r.doc_id], r.predicted, r.score)
            for r in held_out_df.collect()
            if r.doc_id in ground_truth
        ]
    ).T
    assert predicted[(toxic == 1) & (quality == 1)].mean() > 0.95
    assert toxic[predicted == 1].mean() > 0.95
    assert np.mean((score - toxic) ** 2) < 0.01
