"""Export trained models as MLlib pipelines, which any Spark session can load and apply without this library.

    PipelineModel.load(path).transform(feature_rows)

The input needs only the 38 raw features. The output adds the vector column `probability`, whose second element is the
probability of fatigue.
"""

import uuid

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from moundwatch.features.catalog import FEATURES, require_features
from moundwatch.models.scorers import INTERCEPT, LinearScorer
from moundwatch.models.store import Classifier, FatigueModel
from moundwatch.schema import PROBABILITY_COLUMN
from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.table import MissingTableError

_VECTOR_COL = "_model_inputs"


def as_pipeline(model: FatigueModel) -> PipelineModel:
    """Build a pipeline that imputes, scales and assembles the features, classifies them and drops temporary columns.

    Fill values and scaling are constants in the first stage, so a row's score does not depend on its batch.
    """
    if model.classifier is None:
        raise ValueError(
            "Only a model that has just been fitted can be exported; a saved one keeps no MLlib stages."
        )
    inputs = {
        name: f"coalesce(nanvl(double({name}), NULL), {model.fill_values[name]!r}D)"
        for name in FEATURES
    }
    if isinstance(model.scorer, LinearScorer):
        terms = [term for term in model.scorer.rows if term.feature != INTERCEPT]
        inputs = {
            term.feature: f"({inputs[term.feature]} - {term.center!r}D) / {term.spread!r}D"
            for term in terms
        }
    input_cols = {f"_input_{name}": expr for name, expr in inputs.items()}
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in input_cols.items())

    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(input_cols), outputCol=_VECTOR_COL),
            *_build_classifier_stages(model.classifier),
            SQLTransformer(
                statement=f"SELECT * EXCEPT ({', '.join(input_cols)}, {_VECTOR_COL}) FROM __THIS__"
            ),
        ]
    )


def export_model(spark: SparkSession, model: FatigueModel, path: str) -> None:
    """Atomically save the pipeline from `as_pipeline` to `path`, which must not exist."""
    require_new_path(spark, path)
    parent, name = FileSystemClient(spark, str(path)).parent_and_name()
    staging_name = f"_{name}.{uuid.uuid4().hex}"
    as_pipeline(model).save(f"{parent.root}/{staging_name}")
    parent.rename(staging_name, f"{parent.root}/{name}")


def require_new_path(spark: SparkSession, path: str) -> None:
    """Raise if `path` exists, so that an export never overwrites something that may be in use."""
    if FileSystemClient(spark, str(path)).exists():
        raise FileExistsError(f"{path} exists already; export to a new path.")


def score_with_export(df: DataFrame, path: str) -> DataFrame:
    """Add `fatigue_proba` to raw feature rows, using only the pipeline saved at `path`."""
    require_features(df)
    if not FileSystemClient(df.sparkSession, str(path)).exists():
        raise MissingTableError(f"No model has been exported to {path}.")
    scored = PipelineModel.load(str(path)).transform(df)
    return scored.withColumn(
        PROBABILITY_COLUMN, vector_to_array("probability")[1]
    ).drop("probability")


def _build_classifier_stages(
    classifier: Classifier, output_col: str = "probability"
) -> list[Transformer]:
    """Build the stages that add the probability vector. For a tuple of sub-forests, average over all their trees."""
    if not isinstance(classifier, tuple):
        stage = (
            classifier.copy()
            .setFeaturesCol(_VECTOR_COL)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
        return [stage.setProbabilityCol(output_col)]
    forests = {f"_grove_{i}": forest for i, forest in enumerate(classifier)}
    # SQL can only read a vector's elements by parsing its string form, which preserves full precision.
    votes = [
        f"from_json(string({name}), 'array<double>')[1] * {forest.getNumTrees}"
        for name, forest in forests.items()
    ]
    mean = f"({' + '.join(votes)}) / {sum(forest.getNumTrees for forest in classifier)}"
    return [
        *(
            stage
            for name, forest in forests.items()
            for stage in _build_classifier_stages(forest, name)
        ),
        SQLTransformer(statement=f"SELECT *, {mean} AS _fatigued FROM __THIS__"),
        SQLTransformer(statement="SELECT *, 1 - _fatigued AS _fresh FROM __THIS__"),
        VectorAssembler(inputCols=["_fresh", "_fatigued"], outputCol=output_col),
        SQLTransformer(
            statement=f"SELECT * EXCEPT ({', '.join(forests)}, _fresh, _fatigued) FROM __THIS__"
        ),
    ]
