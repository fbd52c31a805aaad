"""Feature vectors for the classifiers.

Category codes are encoded as indicator vectors whose width is fitted on training rows: width W
is the largest code seen, code c < W sets slot c, and the largest code (and any larger one) is
all zeros, the "last category dropped" convention. The encoder is a regular `pyspark.ml`
Estimator, so it composes in a Pipeline and saves with it; its transform is built from Spark
SQL functions, so encoding runs in the JVM with whole-stage codegen and no Python worker.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.operators.prepare import CREDIT_SPEC, FeatureSpec


def indicator_array(code: Column, width: int) -> Column:
    """array<double> of `width` slots with 1.0 at position `code` when code < width; null code -> null."""
    if width <= 0:
        return F.when(code.isNotNull(), F.array().cast("array<double>"))
    c = code.cast("int")
    one, last = F.array(F.lit(1.0)), F.lit(width - 1)
    # Built from whole runs of zeros: a lambda called for every slot would take most of the time of encoding.
    marked = F.concat(F.array_repeat(F.lit(0.0), c), one, F.array_repeat(F.lit(0.0), last - c))
    return F.when(c.between(0, width - 1), marked).when(c.isNotNull(), F.array_repeat(F.lit(0.0), width))


class _EncoderParams(HasInputCols, HasOutputCols):
    pass


class CodeIndicatorModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted indicator encoder: one width per input column."""

    widths = Param(Params._dummy(), "widths", "fitted width per input column", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, widths=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getWidths(self) -> list[int]:
        return self.getOrDefault(self.widths)

    def encodings(self) -> list[tuple[str, str, int]]:
        return list(zip(self.getInputCols(), self.getOutputCols(), self.getWidths()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # The vector size is stated as ML attribute metadata, so downstream stages such as
        # VectorAssembler know it without looking at data (required on streams).
        return dataset.withColumns(
            {
                out: F.when(F.col(inp).isNotNull(), array_to_vector(indicator_array(F.col(inp), w))).alias(
                    out, metadata={"ml_attr": {"num_attrs": w}}
                )
                for inp, out, w in self.encodings()
            }
        )


class CodeIndicatorEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of CodeIndicatorModel: width = largest code of each column in the fitting rows."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CodeIndicatorModel:
        inputs = self.getInputCols()
        row = dataset.agg(*[F.max(F.col(c).cast("int")).alias(c) for c in inputs]).first()
        widths = [int(row[c]) if row[c] is not None else 0 for c in inputs]
        model = CodeIndicatorModel(inputCols=inputs, outputCols=self.getOutputCols(), widths=widths)
        return self._copyValues(model)


def encoded_name(column: str) -> str:
    return f"{column}_indicator"


def standard_stages(spec: FeatureSpec = CREDIT_SPEC, output: str = "features") -> list:
    """The stock recipe: indicator vectors of the codes, then the raw measures, assembled."""
    encoder = CodeIndicatorEncoder(
        inputCols=list(spec.categorical), outputCols=[encoded_name(c) for c in spec.categorical]
    )
    assembler = VectorAssembler(
        inputCols=[*(encoded_name(c) for c in spec.categorical), *spec.numeric], outputCol=output
    )
    return [encoder, assembler]


def slot_names(widths: list[int], spec: FeatureSpec = CREDIT_SPEC) -> list[str]:
    """Names of the feature slots: 'account_balance=1', ..., then the measures."""
    names = []
    for column, width in zip(spec.categorical, widths):
        names.extend(f"{column}={code}" for code in range(width))
    names.extend(spec.numeric)
    return names


def fitted_widths(model) -> list[int]:
    """Widths of the indicator encoder inside a fitted PipelineModel."""
    for stage in model.stages:
        if isinstance(stage, CodeIndicatorModel):
            return stage.getWidths()
    raise ValueError("pipeline has no fitted indicator encoder")


class StageChain:
    """Immutable builder of a stage list: encoders, an assembler, then any further stages.

    Each call returns a new chain, so a shared base recipe can be extended per model.
    """

    def __init__(self, stages: tuple = ()):
        self._stages = tuple(stages)

    def encode(self, inputs: list[str], outputs: list[str]) -> "StageChain":
        return StageChain((*self._stages, CodeIndicatorEncoder(inputCols=inputs, outputCols=outputs)))

    def assemble(self, inputs: list[str], output: str = "features") -> "StageChain":
        return StageChain((*self._stages, VectorAssembler(inputCols=inputs, outputCol=output)))

    def then(self, stage) -> "StageChain":
        return StageChain((*self._stages, stage))

    @property
    def stages(self) -> list:
        return list(self._stages)

    def build(self) -> Pipeline:
        return Pipeline(stages=list(self._stages))


def standard_chain(spec: FeatureSpec = CREDIT_SPEC) -> StageChain:
    return StageChain(tuple(standard_stages(spec)))
