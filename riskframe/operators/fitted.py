"""Base class for preprocessing steps that are fitted on training data."""

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class FittedTransformer(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A `PipelineModel` stage with JSON-serialisable fitted state, so it is saved and loaded with the classifier."""

    learned = Param(
        Params._dummy(), "learned", "what the step learned, as JSON-compatible values"
    )

    def __init__(self, state: Any = None):
        super().__init__()
        if state is not None:
            self._set(learned=state)

    @property
    def state(self) -> Any:
        return self.getOrDefault(self.learned)
