"""Logistic regression model of transaction fraud probability.

Features come from the current record and the same customer's previous record in arrival order.
To avoid data leakage, later arrivals are never used and training uses only each row's own label.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import clock, risk
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_labelled
from ledgersift.operators.timeline import Timeline
from ledgersift.schema import AMOUNT, RECORD_KEY

# Feature hashing bounds the model size regardless of feature cardinality.
N_FEATURES = 2**13

_CATEGORICAL_COLUMNS = (
    "account_type",
    "channel",
    "merchant_category",
    "transaction_direction",
    "transaction_status",
)
_PASSTHROUGH_COLUMNS = (*RECORD_KEY, "is_fraud")


def features(records_df: DataFrame) -> DataFrame:
    """Return the key, label and features of each distinct record. All features are categorical."""
    events_df = records_df.withColumn("event_second", clock.event_seconds())
    lag_columns = [
        "received_at",
        "transaction_id",
        AMOUNT,
        "event_second",
        "state",
        "device_id",
    ]
    arrivals = Timeline.of(events_df, ["customer_id"], lag_columns)
    arrivals = arrivals.previous(
        **{f"previous_{name}": name for name in lag_columns}
    ).rows

    def matches_previous(name: str) -> Column:
        return F.col(name).eqNullSafe(F.col(f"previous_{name}"))

    gap = F.abs(F.col("event_second") - F.col("previous_event_second"))
    lag_features = {
        "jump": _magnitude_bucket(
            F.try_divide(F.col(AMOUNT).cast("double"), f"previous_{AMOUNT}")
        ),
        "pause": F.concat_ws(
            "/", _magnitude_bucket(gap + 1), F.upper(F.trim("account_type"))
        ),
        "same_state": matches_previous("state"),
        "same_device": F.col("device_id") == F.col("previous_device_id"),
    }
    feature_exprs = {
        **{name: F.upper(F.trim(name)) for name in _CATEGORICAL_COLUMNS},
        **risk.factor_flags(),
        "hour_band": clock.hour_band(),
        "size": _magnitude_bucket(F.col(AMOUNT)),
        "has_counterparty": all_not_null("counterparty_id"),
        **{
            name: F.when(all_not_null("customer_id"), value)
            for name, value in lag_features.items()
        },
    }
    deduplicated_df = arrivals.filter(
        ~(matches_previous("transaction_id") & matches_previous("received_at"))
    )
    return deduplicated_df.select(
        *_PASSTHROUGH_COLUMNS,
        *(value.cast("string").alias(name) for name, value in feature_exprs.items()),
    )


def train(
    features_df: DataFrame, penalty: float = 1e-3, max_iter: int = 25
) -> PipelineModel:
    """Fit the model on the labelled rows returned by ``features``.

    One example per class with all-null features acts as a prior, so the fit is well defined and
    finite even when the training data contains no fraud.
    """
    feature_columns = features_df.drop(*_PASSTHROUGH_COLUMNS).columns
    prior_df = features_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("is_fraud")
    )
    train_df = features_df.filter(is_labelled()).unionByName(
        prior_df, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=N_FEATURES
    )
    regression = LogisticRegression(
        labelCol="is_fraud", regParam=penalty, maxIter=max_iter, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return the key, label and ``fraud_probability`` for each row of ``features`` output."""
    probability = vector_to_array(F.col("probability"))[1].alias("fraud_probability")
    return model.transform(features_df).select(*_PASSTHROUGH_COLUMNS, probability)


def _magnitude_bucket(value: Column) -> Column:
    """Return the floor of the base-3 logarithm, or null if the value is not positive."""
    return F.floor(F.log(3.0, value))
