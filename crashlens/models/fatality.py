"""A unit fatality model: the chance that a unit has a death, from unit and person attributes.

Features come from each distinct unit and its primary person (the lowest
person number of the unit): vehicle kind, body style, damage level,
contributing factor, insurance, parked flag, model year, and the person's
type, airbag, alcohol result, gender and age.  The person's injury severity,
death count and time of death are left out, since they restate the label.  Categorical labels are indexed and one-hot encoded (unseen or
missing labels get their own slot), all columns of a row in one step, since
every pass over the units encodes them, and a logistic regression is fitted
without class weights, so that its probabilities keep the true rate; it is fitted with Spark ML, so training is distributed over the units.

Crashes are split by a hash of ``CRASH_ID`` into a training part and a
held-out part (units of one crash never straddle the split); every unit is
scored, and ``held_out`` marks the rows the model did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["CRASH_ID", "UNIT_NBR"]

UNIT_CATEGORICAL = [
    "UNIT_DESC_ID",
    "VEH_PARKED_FL",
    "VEH_BODY_STYL_ID",
    "VEH_DMAG_SCL_1_ID",
    "CONTRIB_FACTR_1_ID",
    "FIN_RESP_TYPE_ID",
]
PERSON_CATEGORICAL = [
    "PRSN_TYPE_ID",
    "PRSN_AIRBAG_ID",
    "PRSN_ALC_RSLT_ID",
    "PRSN_GNDR_ID",
]
CATEGORICAL = UNIT_CATEGORICAL + PERSON_CATEGORICAL
NUMERIC = ["model_year", "model_year_missing", "age", "age_missing"]
MISSING = "<missing>"


@dataclass(frozen=True)
class FatalityModel:
    """A fitted pipeline and its area under the ROC curve on held-out crashes."""

    pipeline: PipelineModel
    held_out_auc: float


def unit_features(units: DataFrame, persons: DataFrame, held_out_share: int = 5) -> DataFrame:
    """One row per distinct unit: key, label ``has_death``, raw features, ``held_out`` flag.

    ``held_out_share`` = n puts about one crash in n into the held-out part.
    """
    unit_rows = units.select(*UNIT, *UNIT_CATEGORICAL, "VEH_MOD_YEAR", "DEATH_CNT").distinct()
    person_cols = PERSON_CATEGORICAL + ["PRSN_AGE"]
    # Copies of a person don't change the minimum, so they need no step of their own.
    first_person = persons.groupBy(*UNIT).agg(
        F.min_by(F.struct(*person_cols), F.col("PRSN_NBR")).alias("_p")
    )
    joined = unit_rows.join(first_person, UNIT, "left")
    year = F.col("VEH_MOD_YEAR")
    age = F.col("_p.PRSN_AGE")
    return joined.select(
        *UNIT,
        (F.coalesce(F.col("DEATH_CNT"), F.lit(0)) > 0).cast("double").alias("has_death"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in UNIT_CATEGORICAL],
        *[F.coalesce(F.col(f"_p.{c}"), F.lit(MISSING)).alias(c) for c in PERSON_CATEGORICAL],
        F.when(year.between(1900, 2100), year - 2000).otherwise(0).cast("double").alias("model_year"),
        (~year.between(1900, 2100) | year.isNull()).cast("double").alias("model_year_missing"),
        F.when(age.between(0, 120), age).otherwise(0).cast("double").alias("age"),
        (~age.between(0, 120) | age.isNull()).cast("double").alias("age_missing"),
        (F.pmod(F.xxhash64(F.col("CRASH_ID")), F.lit(held_out_share)) == 0).alias("held_out"),
    )


class LabelVectors(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One sparse vector per row: a slot for each label of the indexed columns, then the numeric columns.

    The vectors are those of a one-hot encoder for each indexed column and a
    vector assembler.  Those build a vector per column and row first; this
    fills whole Arrow batches at once.  Columns indexed by ``StringIndexer``
    carry their labels in the schema; every other column counts as numeric.
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        labels = [dataset.schema[c].metadata.get("ml_attr", {}).get("vals") for c in columns]
        is_label = np.array([v is not None for v in labels])
        ends = np.cumsum([1 if v is None else len(v) for v in labels])
        starts = np.concatenate([[0], ends[:-1]])
        size = int(ends[-1])

        def vectors(*batch: pa.Array) -> pa.Array:
            rows = len(batch[0])
            given = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch])
            slots = (starts + np.where(is_label, given, 0)).astype(np.int32)
            values = np.where(is_label, 1.0, given)
            offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * len(batch))
            fields = {
                "type": pa.array(np.zeros(rows, np.int8)),  # 0: sparse
                "size": pa.array(np.full(rows, size, np.int32)),
                "indices": pa.ListArray.from_arrays(offsets, pa.array(slots.ravel())),
                "values": pa.ListArray.from_arrays(offsets, pa.array(values.ravel())),
            }
            return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

        encode = F.arrow_udf(vectors, VectorUDT())
        return dataset.withColumn(self.getOutputCol(), encode(*[F.col(c).cast("double") for c in columns]))


def _pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            LabelVectors(inputCols=indexed + NUMERIC, outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="has_death",
                regParam=0.001,
                # Held-out AUC is the same after 20 iterations as after 50; each is a pass.
                maxIter=20,
            ),
        ]
    )


def fit_fatality_model(features: DataFrame) -> FatalityModel:
    """Fit on the training crashes and measure the area under ROC on the held-out ones.

    ``features`` is read several times, so it should be stored or persisted.
    The optimiser's passes run on vectors that the regression itself keeps in
    memory (spilling to disk) and releases afterwards.
    """
    model = _pipeline().fit(features.filter(~F.col("held_out")))
    held_out = features.filter(F.col("held_out"))
    evaluator = BinaryClassificationEvaluator(
        labelCol="has_death", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    )
    auc = evaluator.evaluate(model.transform(held_out)) if not held_out.isEmpty() else float("nan")
    return FatalityModel(model, auc)


def score_units(model: FatalityModel, features: DataFrame) -> DataFrame:
    """Every unit with its label, predicted death probability and held-out flag."""
    scored = model.pipeline.transform(features)
    return scored.select(
        F.col("CRASH_ID").cast("bigint").alias("CRASH_ID"),
        F.col("UNIT_NBR").cast("int").alias("UNIT_NBR"),
        F.col("has_death").cast("int").alias("has_death"),
        vector_to_array(F.col("probability"))[1].alias("death_probability"),
        F.col("held_out"),
    )


def unit_fatality_scores(
    units: DataFrame, persons: DataFrame, work_dir: str | None = None
) -> tuple[DataFrame, float]:
    """Fit the model on the given tables and score every unit; also return the held-out AUC.

    With ``work_dir`` (a folder shared by the cluster) the feature table is
    written there once and every later pass (class rate, fitting, evaluation,
    scoring) reads it, instead of recomputing the unit-person join each time.
    Without it the table is persisted while the model is fitted.
    """
    features = unit_features(units, persons)
    if work_dir:
        path = f"{work_dir.rstrip('/')}/unit_features"
        features.write.mode("overwrite").parquet(path)
        features = features.sparkSession.read.parquet(path)
        model = fit_fatality_model(features)
    else:
        features.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = fit_fatality_model(features)
        finally:
            features.unpersist()
    return score_units(model, features), model.held_out_auc
