"""Save and load trained models so they can be reused across crawls.

Each model is one JSON file, which unlike a pickle executes no code on load. Any location Spark can
write to is supported. Saved models are never overwritten, so past results stay reproducible.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from runrate.llm.byte_network import ByteNetwork
from runrate.llm.language import LanguageModel
from runrate.llm.toxicity import NullDistribution, Lexicon, ToxicityModel
from runrate.sources.folders import Folder

_LANGUAGE_FILE = "language.json"
_TOXICITY_FILE = "toxicity.json"


def save_language_model(
    spark: SparkSession, model: LanguageModel, location: str
) -> None:
    """Save the languages and weights. Raise ``FileExistsError`` if the model file exists."""
    weights = [array.tolist() for array in model.network.weights]
    fields = {"languages": model.languages, "weights": weights}
    _write(Folder(spark, location), _LANGUAGE_FILE, fields)


def load_language_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load a saved language model. Its predictions are identical to the original's."""
    fields = json.loads(Folder(spark, location).read_text(_LANGUAGE_FILE))
    network = ByteNetwork(len(fields["languages"]), np.random.default_rng())
    for weights, saved_weights in zip(network.weights, fields["weights"], strict=True):
        weights[:] = saved_weights
    return LanguageModel(fields["languages"], network)


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, location: str
) -> None:
    """Save the lexicon and calibration. Raise ``FileExistsError`` if the model file exists."""
    _write(Folder(spark, location), _TOXICITY_FILE, asdict(model))


def load_toxicity_model(spark: SparkSession, location: str) -> ToxicityModel:
    """Load a saved toxicity model. Its scores are identical to the original's."""
    fields = json.loads(Folder(spark, location).read_text(_TOXICITY_FILE))
    lexicon = Lexicon(**fields["lexicon"])
    null_distribution = NullDistribution(**fields["law"])
    return ToxicityModel(
        lexicon, null_distribution, fields["slope"], fields["intercept"]
    )


def _write(folder: Folder, name: str, fields: dict) -> None:
    if folder.has(name):
        raise FileExistsError(f"{folder.path(name)} already holds a model")
    folder.create_text(name, json.dumps(fields))
