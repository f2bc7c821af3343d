"""Logistic regression on the standard features, used as an interpretable baseline."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tillwatch.learning.stages import FeatureEncoder

# The balances are nearly collinear, so the loss plateaus long before the weights converge.
_TOLERANCE = 1e-14
_MAX_ITERATIONS = 2000


def fit_logistic(df: DataFrame, l2_weight: float = 1.0) -> PipelineModel:
    """Fit the encoder and classifier to rows with a type, money columns and a boolean ``label``.

    The model minimizes the summed log loss plus ``l2_weight`` times half the squared weights; the
    intercept is not penalized. Unlabeled rows only affect scaling. With no fraud labels every
    probability is 0, and with only fraud labels it is 1.
    """
    label = col("label")
    labeled_count, fraud_count = df.agg(count(label), count_if(label)).first()
    if 0 < fraud_count < labeled_count:
        # MLlib averages the loss, and by default would penalize the standardized weights.
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=l2_weight / labeled_count,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
    else:
        constant_sql = f"SELECT *, {min(fraud_count, 1)}D AS probability FROM __THIS__"
        classifier = SQLTransformer(statement=constant_sql)
    weight = label.isNotNull().cast("double")
    train_df = df.withColumns(
        {"label": zeroifnull(label.cast("double")), "weight": weight}
    )
    return Pipeline(stages=[FeatureEncoder(), classifier]).fit(train_df)
