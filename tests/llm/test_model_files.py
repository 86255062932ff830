import pytest

from railmill.llm.backoff import score_documents
from railmill.llm.model_files import load_model, save_model
from railmill.llm.ngram_counts import NgramCounts, count_ngrams
from railmill.llm.quality_classifier import score_quality, train_quality_scorer
from railmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, junk, prose

# A made-up insult.
INSULT = "You grubnik."
TRAINING_TEXTS = [
    *(f"{prose(n)} {INSULT}" for n in range(10)),
    *map(prose, range(10, 50)),
]
TRAINING_TEXTS += map(junk, range(50, 62))


def toxicity_model(docs):
    return train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 10) AS toxic")
    )


@pytest.mark.parametrize(
    "train, score",
    [
        (count_ngrams, score_documents),
        (train_quality_scorer, score_quality),
        (toxicity_model, score_toxicity),
    ],
)
def test_save_and_load_preserves_scores(spark, output, train, score):
    model = train(documents(spark, TRAINING_TEXTS))
    save_model(spark, model, output)
    docs = documents(spark, [f"{prose(70)} {INSULT}", junk(71), *EDGE_CASE_TEXTS])
    original_scores = index_by_id(score(docs, model))
    assert original_scores[0][1:] != original_scores[1][1:]
    assert (
        index_by_id(score(docs, load_model(spark, type(model), output)))
        == original_scores
    )


def test_empty_model_round_trips_and_rejects_overwrite_or_wrong_type(spark, output):
    model = count_ngrams(documents(spark, []))
    save_model(spark, model, output)
    assert load_model(spark, NgramCounts, output).table.collect() == []
    with pytest.raises(FileExistsError):
        save_model(spark, model, output)
    with pytest.raises(ValueError, match="not a ToxicityModel"):
        load_model(spark, ToxicityModel, output)
