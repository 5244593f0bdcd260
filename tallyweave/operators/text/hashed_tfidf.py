"""Hashed TF-IDF as a `pyspark.ml` stage that can be fitted once, saved with a pipeline and applied to new data."""

from collections.abc import Sequence
from typing import Self

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasNumFeatures, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyweave.operators.text.hashing import (
    DEFAULT_BUCKETS,
    count_tokens,
    fit_idf_weighting,
)


class _HashedTfIdfParams(HasInputCol, HasOutputCol, HasNumFeatures):
    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="text", outputCol="features", numFeatures=DEFAULT_BUCKETS
        )

    def setInputCol(self, value: str) -> Self:
        """Set the input text column. Nulls are treated as empty strings."""
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> Self:
        """Set the output column for the sparse vectors."""
        return self._set(outputCol=value)

    def _counted(self, dataset: DataFrame) -> DataFrame:
        texts = dataset.withColumn("_text", coalesce(self.getInputCol(), lit("")))
        return count_tokens(texts, "_text", self.getNumFeatures(), "_counts")


class HashedTfIdf(
    Estimator, _HashedTfIdfParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits the smoothed inverse document frequency of each of `numFeatures` hash buckets."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str = "text",
        outputCol: str = "features",
        numFeatures: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def setNumFeatures(self, value: int) -> Self:
        """Set the number of hash buckets."""
        return self._set(numFeatures=value)

    def _fit(self, dataset: DataFrame) -> "HashedTfIdfModel":
        idf_stage = fit_idf_weighting(
            self._counted(dataset).selectExpr("_counts AS counts"),
            self.getNumFeatures(),
        )
        return self._copyValues(
            HashedTfIdfModel(idf_stage.getScalingVec().toArray().tolist())
        )


class HashedTfIdfModel(
    Model, _HashedTfIdfParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Model that adds a vector of hashed token counts scaled by the fitted IDF weights. Requires no shuffle."""

    idf = Param(
        Params._dummy(), "idf", "the weight of each bucket", TypeConverters.toListFloat
    )

    def __init__(self, idf: Sequence[float] = ()) -> None:
        super().__init__()
        self._set(idf=list(idf), numFeatures=len(idf))

    def getIdf(self) -> list[float]:
        """Return the IDF weight of each hash bucket."""
        return self.getOrDefault(self.idf)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        idf_stage = ElementwiseProduct(
            scalingVec=self.getIdf(), inputCol="_counts", outputCol=self.getOutputCol()
        )
        return idf_stage.transform(self._counted(dataset)).drop("_counts")
