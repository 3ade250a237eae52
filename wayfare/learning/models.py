"""The three mode classifiers, trained with Spark MLlib on standardised features.

* logistic regression: multinomial, 100 iterations, L2 penalty 0.01;
* random forest: 200 trees, depth 12, seed 42, Gini, bootstrap;
* one-vs-rest boosted trees: one binary GBT per mode (80 iterations, depth 6,
  step 0.1, seed 42, logistic loss); the highest score wins. The binary
  models are independent, so they are fitted concurrently.

Predictions keep the segment keys and map the class index back to a name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.learning.features import SEGMENT_KEYS, LabelIndex
from wayfare.schemas import FEATURES

Z_FEATURES = ["z_" + f for f in FEATURES]
MODEL_NAMES = ["logistic_regression", "random_forest", "boosted_ovr"]


def assemble(examples: DataFrame, inputs: Sequence[str] = Z_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(examples)


def logistic(max_iter: int = 100, reg: float = 0.01, elastic_net: float = 0.0):
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=reg, elasticNetParam=elastic_net, family="multinomial")


def random_forest(trees: int = 200, depth: int = 12, seed: int = 42):
    # With cached node ids the driver need not send the growing trees to the executors for every group of nodes.
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
                                  impurity="gini", bootstrap=True, cacheNodeIds=True)


#: Most nodes of forests that are trained side by side; the driver holds them all while they grow.
MOST_NODES = 2_000_000


def forests_at_once(rows: int, trees: int = 200, depth: int = 12, most: int = 4) -> int:
    """How many forests, of ``rows`` training rows each, to train side by side: at least one, at most ``most``.

    A tree has at most two nodes a row and 2^(depth + 1) in all.
    """
    return max(1, min(most, MOST_NODES // max(1, trees * min(2 * rows, 2 ** (depth + 1)))))


def boosted_ovr(max_iter: int = 80, depth: int = 6, step: float = 0.1, seed: int = 42,
                parallelism: int = 6):
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=depth,
                        stepSize=step, seed=seed, lossType="logistic")
    return OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", parallelism=parallelism)


def estimator(name: str):
    return {"logistic_regression": logistic, "random_forest": random_forest,
            "boosted_ovr": boosted_ovr}[name]()


ROWS_PER_PARTITION = 50_000
#: Each task that predicts reads the whole model first, which takes seconds for a large forest.
PREDICTED_ROWS_PER_PARTITION = 10_000


def sized_for_training(data: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition training rows to about ``rows_per_partition`` rows per task.

    Tree ensembles and boosting run one Spark job per iteration; a few
    thousand examples spread over many tasks spend their time scheduling.
    Large training sets keep one task per ``rows_per_partition`` rows.
    """
    n = data.count()
    parts = max(1, -(-n // rows_per_partition))
    return data.repartition(parts).cache()


def train(name: str, train_rows: DataFrame):
    """Fit model ``name`` on training examples (rows with a label)."""
    data = assemble(train_rows.where(F.col("label").isNotNull())).select("features", "label")
    return estimator(name).fit(sized_for_training(data))


def predict_modes(model, rows: DataFrame, index: LabelIndex, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Predicted mode name for every row; the true ``mode`` is kept alongside."""
    scored = model.transform(assemble(rows))
    return scored.select(*keys, index.mode_of(F.col("prediction")).alias("predicted"))


def fit_and_predict(name: str, examples: DataFrame, index: LabelIndex):
    """Train on the 'train' side of ``examples`` and predict its 'test' side."""
    model = train(name, examples.where(F.col("split") == "train"))
    test = examples.where(F.col("split") == "test")
    tasks = max(1, -(-test.count() // PREDICTED_ROWS_PER_PARTITION))
    return model, predict_modes(model, test.coalesce(tasks), index)
