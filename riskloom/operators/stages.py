"""Preprocessing steps as Spark ML pipeline stages.

Any dataclass with ``fit(rows)`` that gives another dataclass with ``transform(rows)`` can be a
stage, such as those of :mod:`riskloom.operators.preprocess`.  Settings and fitted
statistics are ML params, so pipelines of them are saved and loaded like others.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from importlib import import_module

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class _Described(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stands for a dataclass."""

    kind = Param(Params._dummy(), "kind", "module and name of the dataclass", TypeConverters.toString)
    values = Param(Params._dummy(), "values", "its fields, as JSON", TypeConverters.toString)

    @classmethod
    def of(cls, step):
        kind = f"{type(step).__module__}:{type(step).__qualname__}"
        return cls()._set(kind=kind, values=json.dumps(asdict(step)))

    def unwrap(self):
        """The dataclass itself."""
        module, name = self.getOrDefault(self.kind).split(":")
        return getattr(import_module(module), name)(**json.loads(self.getOrDefault(self.values)))


class FittedStep(Model, _Described):
    """A fitted step: applies the statistics that it holds."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.unwrap().transform(dataset)


class Step(Estimator, _Described):
    """A step to fit, as in ``Pipeline(stages=[Step.of(Imputer(columns)), Step.of(RobustScaler(columns))])``."""

    def _fit(self, dataset: DataFrame) -> FittedStep:
        return FittedStep.of(self.unwrap().fit(dataset))
