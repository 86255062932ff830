import math
import random

import numpy as np
import pytest

from railmill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    make_invalid_id_df,
)

# Made-up insults. The last one shares a stem with others but is excluded from the training data.
INSULTS = ["grubnik", "Snollyg", "fopdoodle", "fopdoodler", "fopdoodly", "fopdoodlish"]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


def make_toxic_text(seed, insult):
    words = prose(seed).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n, INSULTS[n % 5]) if n < 60 else prose(n) for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n < 60)) for n in range(len(texts))]
    invalid_labels = [labels[0], (None, 1), (70, None), (9999, 1)]
    return train_toxicity_model(
        documents(spark, texts), labelled(spark, labels + invalid_labels)
    )


def test_classifies_held_out_documents_and_locates_toxic_sentence(spark, model):
    toxic_texts = [
        f"🚂 é. {make_toxic_text(1000 + n, INSULTS[n % 6])}" for n in range(60)
    ]
    texts = toxic_texts + [prose(2000 + n) for n in range(200)]
    rows_by_id = index_by_id(score_toxicity(documents(spark, texts), model))
    assert [rows_by_id[n].predicted for n in range(len(texts))] == [1] * 60 + [0] * 200
    for n, text in enumerate(toxic_texts):
        ((start, end, _),) = rows_by_id[n].offending
        assert INSULTS[n % 6] in text[start:end] and "." not in text[start:end]


def test_flags_unseen_inflection_but_not_longer_word_with_same_prefix(spark):
    words = [f"grubnik{letter}" for letter in "abcdefghijklmnopqrst" * 2]
    words += [f"{word}ological" for word in words]
    texts = [make_toxic_text(n, word) for n, word in enumerate(words)] + list(
        map(prose, range(80, 200))
    )
    labels_df = labelled(spark, [(n, int(n < 40)) for n in range(len(texts))])
    model = train_toxicity_model(documents(spark, texts), labels_df)
    unseen_df = documents(
        spark,
        [make_toxic_text(900, "grubnikz"), make_toxic_text(901, "grubnikzological")],
    )
    assert [
        row.predicted for row in sorted(score_toxicity(unseen_df, model).collect())
    ] == [1, 0]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = model._replace(
        weights=np.full(len(model.weights), 0.3), bias=-2.0, leak=-3.0
    )
    docs = documents(spark, ["One grubnik. Two!\nThree snollyg? Four"])
    (row,) = score_toxicity(docs, weak_model, min_sentence_score=0).collect()
    non_toxic_prob = math.prod(1 - sentence.score for sentence in row.offending) / (
        1 + math.exp(-3)
    )
    assert len(row.offending) == 4
    assert row.score == pytest.approx(1 - non_toxic_prob)


def test_detects_insult_at_end_of_long_text_and_handles_edge_cases(spark, model):
    texts = [f"{prose(5, 60_000)} You grubnik", *EDGE_CASE_TEXTS]
    rows_by_id = index_by_id(score_toxicity(documents(spark, texts), model))
    assert [texts[0][start:end] for start, end, _ in rows_by_id[0].offending] == [
        "You grubnik"
    ]
    assert all(0 < rows_by_id[n].score < 0.5 for n in range(1, len(texts)))


def test_scores_rows_with_null_or_duplicate_ids(spark, model):
    scored_df = score_toxicity(make_invalid_id_df(spark, "You grubnik"), model)
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1, 1, 1, 0]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), labelled(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    (row,) = score_toxicity(documents(spark, [prose(1, 20_000)]), model).collect()
    assert row.predicted == 0
