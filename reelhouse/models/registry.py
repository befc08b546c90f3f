"""Model registry that publishes each saved model together with its test metrics."""

import logging
import uuid
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from reelhouse.sinks.published import publish_table, read_published

logger = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)

# Hold out every fifth movie. Splitting by id keeps the assignment stable across runs.
TRAIN_TEST_SPLIT_EXPR = "if(id_movies % 5 = 0, 'test', 'train')"


def save_model(model: MLWritable, metrics: DataFrame, folder: str) -> None:
    """Save the model, then make it the folder's current version by publishing its one-row ``metrics`` report."""
    name = f"model-{uuid.uuid4().hex}"
    model.write().save(f"{folder}/{name}")
    publish_metrics(metrics.selectExpr(f"'{name}' AS model", "*"), folder)


def publish_metrics(metrics: DataFrame, folder: str) -> None:
    """Publish and log a model's one-row metrics report."""
    report = publish_table(metrics, folder)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", folder, report.first().asDict())


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the current model from ``folder``."""
    (name,) = read_published(spark, folder).select("model").first()
    return model_class.load(f"{folder}/{name}")
