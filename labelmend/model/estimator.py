"""The classifier as a Spark ML stage, for use with ``Pipeline`` and the ML tuning tools."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from labelmend.functions.columns import named
from labelmend.model.classifier import Classifier
from labelmend.model.examples import prepare_examples
from labelmend.model.scoring import best_class
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.model.store import ModelStore, generate_version_name
from labelmend.model.training import train
from labelmend.operators.splits import fit_only_split


class _SharedParams(
    HasInputCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasSeed, HasStepSize
):
    idCol = Param(
        Params._dummy(), "idCol", "unique integer id of a row", TypeConverters.toString
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "rows per mini-batch", TypeConverters.toInt
    )
    dropout = Param(
        Params._dummy(), "dropout", "share of units dropped", TypeConverters.toFloat
    )
    leastLabelRows = Param(
        Params._dummy(),
        "leastLabelRows",
        "rarer labels are Unknown",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="text",
            labelCol="category",
            idCol="row_id",
            predictionCol="predicted",
            maxIter=DEFAULT_SETTINGS.epochs,
            batchSize=DEFAULT_SETTINGS.batch_size,
            dropout=DEFAULT_SETTINGS.dropout,
            seed=DEFAULT_SETTINGS.seed,
            stepSize=DEFAULT_SETTINGS.learning_rate,
            leastLabelRows=DEFAULT_SETTINGS.least_label_rows,
        )


class TextClassifier(
    Estimator, _SharedParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the vocabulary, label index and network on all input rows for ``maxIter`` epochs."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TextClassifierModel:
        training_df = dataset.select(
            named(self.getOrDefault(self.idCol)).cast("bigint").alias("row_id"),
            named(self.getInputCol()).alias("text"),
            named(self.getLabelCol()).cast("string").alias("category"),
        )
        settings = Settings(
            batch_size=self.getOrDefault(self.batchSize),
            epochs=self.getMaxIter(),
            dropout=self.getOrDefault(self.dropout),
            seed=self.getSeed(),
            learning_rate=self.getStepSize(),
            least_label_rows=self.getOrDefault(self.leastLabelRows),
        )
        with prepare_examples(
            training_df, fit_only_split(training_df), settings
        ) as examples:
            return self._copyValues(TextClassifierModel(train(examples, settings)))


class TextClassifierModel(Model, _SharedParams, MLReadable, MLWritable):
    """Adds a prediction column with the highest-scoring class for each row's text."""

    def __init__(self, classifier: Classifier | None = None) -> None:
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = best_class(self.classifier, named(self.getInputCol()))
        return dataset.withColumn(self.getPredictionCol(), prediction["predicted"])

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        ModelStore(self.sparkSession, path, "data").publish(
            self.instance.classifier, generate_version_name()
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> TextClassifierModel:
        model = super().load(path)
        model.classifier = ModelStore(self.sparkSession, path, "data").load()
        return model
