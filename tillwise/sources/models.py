"""Save and load classifiers in a store."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from tillwise.operators.classifiers import Classifier
from tillwise.operators.model_inputs import ModelInputs
from tillwise.sources.store import MissingOutputError, Store

BEST_MODEL = "best_model"


def save_model(store: Store, model: Classifier, name: str = BEST_MODEL) -> None:
    """Save the model, overwriting any model of the same name and any tables stored in its directory.

    The inputs table is written last, so a partially saved model cannot be loaded.
    """
    model.pipeline.write().overwrite().save(store.path(name))
    inputs = model.inputs.to_table().withColumn("model", lit(model.name))
    store.write(f"{name}/inputs", inputs.hint("rebalance"))


def load_model(store: Store, name: str = BEST_MODEL) -> Classifier:
    """Load a saved model. Its predictions are identical to those of the original."""
    if not store.has(f"{name}/metadata"):
        raise MissingOutputError(
            f"No saved model '{name}' in {store.folder}; train the models first"
        )
    if not store.has(f"{name}/inputs"):
        raise MissingOutputError(
            f"The model '{name}' in {store.folder} has no input list; train the models again"
        )
    inputs = store.read(f"{name}/inputs")
    return Classifier(
        inputs.first()["model"],
        ModelInputs.from_table(inputs),
        PipelineModel.load(store.path(name)),
    )
