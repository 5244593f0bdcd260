"""Cosine locality-sensitive hashing as a `pyspark.ml` stage, complementing Spark's Euclidean and MinHash LSH.

Names follow `pyspark.ml` conventions for compatibility with pipelines and parameter grids.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    assert_true,
    col,
    isnotnull,
    mode,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from tallyweave.functions.draws import DEFAULT_SEED
from tallyweave.operators.vectors.hyperplanes import Hyperplanes
from tallyweave.operators.vectors.similarity import (
    is_valid_vector,
    nearest_neighbors,
    similarity_join,
)
from tallyweave.plans.batches import create_small_dataframe, vector_values

METRICS = ("cosine", "scaled")

_PLANES_SCHEMA = "plane_id int, plane array<double>"


class _CosineLSHParams(HasInputCol, HasOutputCol, HasSeed, HasHandleInvalid):
    numHashTables = Param(
        Params._dummy(), "numHashTables", "number of hash tables", TypeConverters.toInt
    )
    bitsPerTable = Param(
        Params._dummy(),
        "bitsPerTable",
        "number of planes in each table",
        TypeConverters.toInt,
    )
    dimension = Param(
        Params._dummy(),
        "dimension",
        "length of the vectors; if unset, the most common one",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="features",
            outputCol="signature",
            numHashTables=1,
            bitsPerTable=1,
            seed=DEFAULT_SEED,
            handleInvalid="error",
        )

    def getNumHashTables(self) -> int:
        """Return the number of hash tables."""
        return self.getOrDefault(self.numHashTables)

    def getBitsPerTable(self) -> int:
        """Return the number of planes in each table."""
        return self.getOrDefault(self.bitsPerTable)

    def setInputCol(self, value: str) -> Self:
        """Set the input column, which must contain vectors or float arrays."""
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> Self:
        """Set the output column for the signatures."""
        return self._set(outputCol=value)

    def setHandleInvalid(self, value: str) -> Self:
        """Set whether to fail on (`error`) or drop (`skip`) all-zero, non-finite or wrong-dimension vectors."""
        return self._set(handleInvalid=value)


class CosineLSH(
    Estimator, _CosineLSHParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that generates seeded random hyperplanes. Only their dimension is inferred from the data."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str = "features",
        outputCol: str = "signature",
        numHashTables: int = 1,
        bitsPerTable: int = 1,
        seed: int = DEFAULT_SEED,
        handleInvalid: str = "error",
        dimension: int | None = None,
    ) -> None:
        super().__init__()
        self._set(
            **{
                name: value
                for name, value in self._input_kwargs.items()
                if value is not None
            }
        )

    def setNumHashTables(self, value: int) -> Self:
        """Set the number of hash tables."""
        return self._set(numHashTables=value)

    def setBitsPerTable(self, value: int) -> Self:
        """Set the number of planes in each table."""
        return self._set(bitsPerTable=value)

    def setSeed(self, value: int) -> Self:
        """Set the random seed used to generate the planes."""
        return self._set(seed=value)

    def _fit(self, dataset: DataFrame) -> "CosineLSHModel":
        dimension = self._dimension_of(dataset)
        planes = Hyperplanes.draw(
            dimension, self.getNumHashTables(), self.getBitsPerTable(), self.getSeed()
        )
        return self._copyValues(CosineLSHModel(planes))

    def _dimension_of(self, dataset: DataFrame) -> int:
        input_col = self.getInputCol()
        values = vector_values(dataset, input_col)
        if self.isSet(self.dimension):
            return self.getOrDefault(self.dimension)
        if isinstance(dataset.schema[input_col].dataType, VectorUDT):
            values = vector_to_array(col(input_col))
        most_common_dimension = (
            dataset.where(isnotnull(input_col))
            .agg(mode(array_size(values), deterministic=True))
            .first()[0]
        )
        if most_common_dimension is None:
            raise ValueError(
                f"column {input_col} has no vector to take the dimension from"
            )
        return most_common_dimension


class CosineLSHModel(Model, _CosineLSHParams, MLReadable, MLWritable):
    """Model that hashes vectors with fixed `planes`. `transform` adds each vector's signs (+1 or -1) in plane order."""

    def __init__(self, planes: Hyperplanes) -> None:
        super().__init__()
        self.planes = planes
        self._set(
            numHashTables=planes.tables,
            bitsPerTable=planes.bits,
            dimension=planes.dimension,
        )

    def bucketIndex(self, dataset: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per vector and hash table, with `table_no`, `bucket` and the `passthrough_cols`."""
        buckets = self.planes.buckets_column(vector_values(dataset, self.getInputCol()))
        return self._valid(dataset).select(
            posexplode(buckets).alias("table_no", "bucket"), *passthrough_cols
        )

    def approxSimilarityJoin(
        self,
        datasetA: DataFrame,
        datasetB: DataFrame,
        threshold: float,
        distCol: str = "distCol",
        metric: str = "cosine",
    ) -> DataFrame:
        """Return the pairs that share a bucket and have a distance strictly below `threshold`.

        The `datasetA` and `datasetB` structs each contain a full input row, with the output column added if missing.
        `metric` must be one of `METRICS`; see `functions.vectors.scaled_distance` for the `scaled` metric.
        """
        if metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
        left = self._whole(self._signed(datasetA), "datasetA")
        right = self._whole(self._signed(datasetB), "datasetB")
        pairs = similarity_join(
            left, right, self.planes, threshold, scaled=metric == "scaled"
        )
        return pairs.withColumnRenamed("distance", distCol)

    def approxNearestNeighbors(
        self,
        dataset: DataFrame,
        key: Vector | Sequence[float],
        numNearestNeighbors: int,
        distCol: str = "distCol",
    ) -> DataFrame:
        """Return the nearest rows that share a bucket with `key`, sorted by ascending distance."""
        values = np.asarray(
            key.toArray() if isinstance(key, Vector) else key, dtype=float
        )
        if (
            values.shape != (self.planes.dimension,)
            or not np.isfinite(values).all()
            or not values.any()
        ):
            raise ValueError(
                f"the key needs {self.planes.dimension} finite entries that are not all zero"
            )
        probe = create_small_dataframe(
            dataset.sparkSession, [(0, values)], "probe int, features array<double>"
        )
        corpus = self._whole(self._valid(dataset), "row").withColumn(
            "position", monotonically_increasing_id()
        )
        neighbors_df = nearest_neighbors(
            corpus, "position", probe, "probe", self.planes, numNearestNeighbors
        )
        return neighbors_df.sortWithinPartitions("place").select(
            "row.*", col("distance").alias(distCol)
        )

    def write(self) -> MLWriter:
        """Return a writer that saves the parameters as metadata and the planes as Parquet."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a saved `CosineLSHModel` and rejects any other type."""
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getOutputCol() in dataset.columns:
            raise ValueError(f"column {self.getOutputCol()} exists already")
        signature = self.planes.signature_column(
            vector_values(dataset, self.getInputCol())
        )
        return self._valid(dataset).withColumn(self.getOutputCol(), signature)

    def _valid(self, dataset: DataFrame) -> DataFrame:
        is_valid = is_valid_vector(dataset, self.planes.dimension, self.getInputCol())
        if self.getHandleInvalid() == "skip":
            return dataset.where(is_valid)
        if self.getHandleInvalid() != "error":
            raise ValueError(
                f"handleInvalid must be 'error' or 'skip', not {self.getHandleInvalid()!r}"
            )
        error_message = f"a vector needs {self.planes.dimension} finite entries that are not all zero"
        return dataset.where(assert_true(is_valid, error_message).isNull())

    def _signed(self, dataset: DataFrame) -> DataFrame:
        return (
            self._valid(dataset)
            if self.getOutputCol() in dataset.columns
            else self._transform(dataset)
        )

    def _whole(self, dataset: DataFrame, struct_col: str) -> DataFrame:
        return dataset.select(
            struct("*").alias(struct_col), col(self.getInputCol()).alias("features")
        )


class _ModelWriter(MLWriter):
    def __init__(self, model: CosineLSHModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that a partially saved model cannot be loaded.
        planes_df = create_small_dataframe(
            self.sparkSession, enumerate(self._model.planes.normals), _PLANES_SCHEMA
        )
        planes_df.coalesce(1).write.parquet(f"{path}/data")
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> CosineLSHModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        if (
            metadata["class"]
            != f"{CosineLSHModel.__module__}.{CosineLSHModel.__name__}"
        ):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {CosineLSHModel.__name__}"
            )
        plane_rows = sorted(
            self.sparkSession.read.schema(_PLANES_SCHEMA)
            .parquet(f"{path}/data")
            .collect()
        )
        params = metadata["paramMap"]
        normals = np.array([row.plane for row in plane_rows])
        model = CosineLSHModel(
            Hyperplanes(normals, params["numHashTables"], params["bitsPerTable"])
        )
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
