"""Matrix factorization as a ``pyspark.ml`` estimator, for use with pipelines, evaluators and tuners."""

from __future__ import annotations

from dataclasses import asdict, fields
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from rankloom.model import FactorModel
from rankloom.operators.ratings import PAIR_COLUMNS, normalize_ratings
from rankloom.operators.scoring import score
from rankloom.sources.folders import Folder, create_scratch_folder
from rankloom.sources.quarantine import filter_accepted
from rankloom.training.factorize import Settings, initialize_model
from rankloom.training.loop import train
from rankloom.training.matrix import RatingMatrix


class _FactorizerWriter(MLWriter):
    """Saves params in the standard ``pyspark.ml`` format, and any factor vectors in a ``factors`` subfolder."""

    def __init__(self, stage: _PersistenceMixin):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        factors = self._stage.factors
        if factors:
            factors.save((Folder(self.sparkSession, path) / "factors").path)
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"rank": factors and factors.rank}
        )


class _FactorizerReader(MLReader):
    def __init__(self, kind: type[_PersistenceMixin]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> _PersistenceMixin:
        """Load a saved stage. Fails if any vector's length differs from the rank in the metadata."""
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        rank = metadata["rank"]
        stage = self._kind(
            rank
            and FactorModel.load(spark, (Folder(spark, path) / "factors").path, rank)
        )
        DefaultParamsReader.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage


class _PersistenceMixin(MLReadable, MLWritable):
    factors: FactorModel | None

    def write(self) -> MLWriter:
        return _FactorizerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FactorizerReader(cls)


class FactorizerModel(Model, _PersistenceMixin):
    """Adds a ``prediction`` column to rows with ``user_id`` and ``item_id``, and a ``residual`` if they have a rating.

    ``on_missing`` controls how ids without a vector are handled: ``error``, ``drop`` or ``null``.
    """

    def __init__(
        self,
        factors: FactorModel,
        history: DataFrame | None = None,
        on_missing: str = "null",
    ):
        super().__init__()
        self.factors, self.history = factors, history
        self.on_missing = Param(self, "on_missing", "error, drop or null")
        self._set(on_missing=on_missing)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.factors, self.getOrDefault(self.on_missing))


class Factorizer(Estimator[FactorizerModel], _PersistenceMixin):
    """Fits a factor model to ``(user_id, item_id, rating)`` rows. Any invalid row fails the fit.

    Every ``Settings`` field is exposed as a keyword argument and a ``Param`` of the same name. A fitted model is
    stored in a temporary folder that is removed when the application exits, so save it to keep it.
    """

    def __init__(
        self,
        warm_start: FactorModel | None = None,
        on_missing: str = "null",
        **settings: Any,
    ):
        super().__init__()
        self.factors = warm_start
        self.on_missing = Param(self, "on_missing", "see FactorizerModel")
        self._setDefault(on_missing=on_missing)
        for name, value in asdict(Settings(**settings)).items():
            setattr(self, name, Param(self, name, f"see Settings.{name}"))
            self._setDefault(**{name: value})

    def _fit(self, dataset: DataFrame) -> FactorizerModel:
        settings = Settings(
            **{field.name: self.getOrDefault(field.name) for field in fields(Settings)}
        )
        scratch = create_scratch_folder(dataset.sparkSession, "fit")
        with RatingMatrix(
            filter_accepted(normalize_ratings(dataset), PAIR_COLUMNS)
        ) as matrix:
            initial_model = initialize_model(matrix, settings, self.factors)
            method = settings.method_for(matrix)
            result = train(
                matrix,
                initial_model,
                method,
                settings.epochs,
                scratch.path,
                **settings.loop_options(),
            )
        scratch.remove_at_exit()
        return FactorizerModel(
            result.model, result.history, self.getOrDefault(self.on_missing)
        )
