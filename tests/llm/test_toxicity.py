import random

import pyarrow as pa
import pytest

from quire.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    collect_sorted_columns,
    prose,
    with_null_and_duplicate_ids,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, plus misspelled variants that are absent from the training data.
INSULTS = ["grumblewart", "snivelpox", "dunderfluke"]
MISSPELT_INSULTS = ["grumbelwart", "sniivelpox", "DUNDERFLUK"]


def make_texts_with_words(rng, words, n_texts):
    return [
        " ".join(f"{prose(rng, 40)} {rng.choice(words)}" for _ in range(3))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    rows = list(
        enumerate(
            make_texts_with_words(rng, INSULTS, 40)
            + make_texts_with_words(rng, ["kind", "words"], 260)
            + [None, ""]
        )
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in rows] + [
        (0, 1),
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    return [*rows, rows[1], (None, "no id")], labels


def test_flags_unseen_misspellings_but_not_edge_case_texts(spark, examples):
    rows, labels = examples
    model = train_toxicity(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA)
    )
    toxic = list(
        enumerate(make_texts_with_words(random.Random(8), MISSPELT_INSULTS, 20))
    )
    clean = with_null_and_duplicate_ids(make_edge_case_documents())
    scored = collect_sorted_columns(
        score_toxicity(documents(spark, toxic + clean), model),
        "doc_id",
        "text",
        "score",
        "predicted",
    )
    assert len(scored) == len(toxic + clean)
    assert all(
        0 <= score <= 1 and predicted == ((doc_id, text) in toxic)
        for doc_id, text, score, predicted in scored
    )


def test_training_with_size_limits_is_independent_of_partitioning(spark, examples):
    docs_df = documents(spark, examples[0])
    labels_df = documents(spark, examples[1], LABELS_SCHEMA)
    config = TrainingConfig(max_rows=200, max_entries=3000, steps=50)
    first_model, second_model = (
        train_toxicity(docs_df.repartition(n_partitions), labels_df, config)
        for n_partitions in (1, 5)
    )
    assert (
        first_model.embeddings.any()
        and (first_model.embeddings == second_model.embeddings).all()
    )


@pytest.mark.parametrize("vocabulary", [64, 0])
def test_reloaded_model_produces_same_scores(spark, examples, tmp_path, vocabulary):
    docs_df = documents(spark, examples[0])
    labels_df = documents(spark, examples[1], LABELS_SCHEMA)
    model = train_toxicity(
        docs_df, labels_df, TrainingConfig(vocabulary=vocabulary, steps=50)
    )
    path = f"{tmp_path}/model.json"
    model.write(spark, path)
    texts = pa.array([text for _, text in examples[0]])
    assert ToxicityModel.read(spark, path).scores(texts) == model.scores(texts)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(docs_df, documents(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_columns(
        score_toxicity(docs_df, model), "doc_id", "predicted"
    ) == [(1, 0), (2, 0)]
    assert score_toxicity(documents(spark, []), model).collect() == []
