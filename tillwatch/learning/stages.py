"""Feature encoding stages that can be used in, and persisted with, any MLlib ``Pipeline``."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, zeroifnull

from tillwatch.learning.features import Feature, build_feature_matrix, fit_features
from tillwatch.schemas import KNOWN_TYPES


class FeatureEncoder(
    Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits money column scaling and one-hot type encoding, dropping the first vocabulary type.

    Unlike MLlib's ``StandardScaler``, it uses the population standard deviation and ignores
    non-finite values.
    """

    vocabulary = Param(
        Params._dummy(), "vocabulary", "types in order", TypeConverters.toListString
    )

    def __init__(
        self, vocabulary: Sequence[str] = KNOWN_TYPES, features_col: str = "features"
    ):
        super().__init__()
        self._set(vocabulary=list(vocabulary), featuresCol=features_col)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        features = fit_features(dataset, self.getOrDefault(self.vocabulary))
        return FeatureEncoderModel(features, self.getFeaturesCol())


class FeatureEncoderModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Scales the money columns in place, adds type indicators and assembles the feature vector.

    Non-finite amounts become null in their columns and 0 (the fitted mean) in the vector.
    """

    fitted = Param(
        Params._dummy(), "fitted", "name, center and spread of each feature, in order"
    )

    def __init__(
        self, features: Sequence[Feature] = (), features_col: str = "features"
    ):
        super().__init__()
        self._set(
            fitted=[list(feature) for feature in features], featuresCol=features_col
        )

    @property
    def features(self) -> list[Feature]:
        """The fitted features, in vector order."""
        return [Feature(*fields) for fields in self.getOrDefault(self.fitted)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = [feature.name.lower() for feature in self.features]
        passthrough_cols = (
            f"`{name}`" for name in dataset.columns if name.lower() not in names
        )
        values = array(*(zeroifnull(col(f"`{name}`").cast("double")) for name in names))
        features_df = build_feature_matrix(dataset, self.features, *passthrough_cols)
        return features_df.withColumn(self.getFeaturesCol(), array_to_vector(values))
