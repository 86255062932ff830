"""Save and load trained models, so that later jobs can score new documents.

A model directory is published atomically and never overwritten. Its ``model.json`` holds the model
type and all bounded-size parameters. N-gram counts grow with the corpus, so they are stored
alongside it as the Parquet table ``counts``.
"""

import json

import numpy as np
from pyspark.sql import SparkSession

from railmill.llm.ngram_counts import Layout, NgramCounts
from railmill.llm.quality_classifier import QualityScorer
from railmill.llm.toxicity import ToxicityModel
from railmill.sources import files

Model = NgramCounts | QualityScorer | ToxicityModel

_ARRAY_TYPES = {
    QualityScorer: {"weights": np.float32},
    ToxicityModel: {"features": np.uint64, "weights": np.float64},
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model atomically to a new directory at ``path``."""
    parameters = model._asdict()
    with files.publishing(spark, *files.split_path(path)) as staging_dir:
        if isinstance(model, NgramCounts):
            parameters.pop("table").write.parquet(f"{staging_dir}/counts")
        model_json = json.dumps(
            {type(model).__name__: parameters}, default=np.ndarray.tolist
        )
        files.write_text(spark, f"{staging_dir}/model.json", model_json)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model saved by :func:`save_model`. Raise ``ValueError`` if not a ``model_cls``."""
    ((name, parameters),) = json.loads(
        files.read_text(spark, f"{path}/model.json")
    ).items()
    if name != model_cls.__name__:
        raise ValueError(f"{path} holds a {name}, not a {model_cls.__name__}")
    if model_cls is NgramCounts:
        return NgramCounts(
            spark.read.parquet(f"{path}/counts"), Layout(*parameters["layout"])
        )
    arrays = {
        name: np.array(parameters[name], dtype)
        for name, dtype in _ARRAY_TYPES[model_cls].items()
    }
    return model_cls(**parameters | arrays)
