"""Logistic regression on the patient features available at triage."""

from itertools import product

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, struct

from caseweave.activities import ENTER, MILESTONES, TRIAGE
from caseweave.functions.cohorts import ACUITY_LEVELS
from caseweave.operators.cases import (
    aggregate_cases,
    add_length_of_stay,
    value_at_first_event,
)
from caseweave.operators.event_log import EventLog, filter_activities
from caseweave.operators.stays import stay_attributes
from caseweave.sources.schemas import VITALS
from caseweave.sources.storage import materialize
from caseweave.sources.tables import create_small_df
from caseweave.sources.versions import (
    get_current_version,
    mark_complete,
    next_version_path,
)

# Typical adult (mean, standard deviation) of each measurement. Temperatures below 50 are assumed to be Celsius.
MEASUREMENT_SCALING = {
    "IF(temperature < 50, temperature * 1.8 + 32, temperature)": (98.3, 1.5),
    "heartrate": (85, 20),
    "resprate": (18, 5),
    "o2sat": (97, 4),
    "sbp": (130, 25),
    "dbp": (78, 15),
    "try_cast(pain AS double)": (4, 4),
}

# Readings at or beyond this absolute z-score are data entry errors (e.g. a misplaced decimal) and treated as missing.
OUTLIER_Z_SCORE = 5

NUM_HASH_FEATURES = 256
L2_PENALTY = 0.005


def build_triage_table(log: EventLog) -> DataFrame:
    """Return one row per stay with an arrival, containing the data available at first triage and the stay's outcome."""
    stays = aggregate_cases(
        filter_activities(log, MILESTONES),
        **stay_attributes(log),
        at_door=value_at_first_event(log, ENTER, struct("gender", "arrival_transport")),
        at_triage=value_at_first_event(
            log, TRIAGE, struct(*VITALS, "pain", "chiefcomplaint")
        ),
    )
    return add_length_of_stay(
        stays.where("arrival IS NOT NULL")
        .select("*", "at_door.*", "at_triage.*")
        .drop("at_door", "at_triage")
    )


def _with_features(stays: DataFrame) -> DataFrame:
    """Add the `features` vector. The encoding is stateless, so the regression coefficients fully define the model."""
    z_scores = [
        f"({measurement} - {mean}) / {stddev}"
        for measurement, (mean, stddev) in MEASUREMENT_SCALING.items()
    ]
    numeric_exprs = [
        f"IF(abs({z_score}) < {OUTLIER_Z_SCORE}, {z_score}, 0)" for z_score in z_scores
    ]
    numeric_exprs += [
        f"{trig_func}(hour(arrival) * pi() / 12)" for trig_func in ("sin", "cos")
    ]
    numeric_exprs += (
        ["log1p(recent_arrivals)"] if "recent_arrivals" in stays.columns else []
    )
    numeric_exprs += [f"int(acuity_case <=> {level})" for level in ACUITY_LEVELS]
    categorical_exprs = [
        f"concat_ws('=', '{name}', {name})" for name in ("gender", "arrival_transport")
    ]
    complaint_tokens_sql = (
        r"regexp_extract_all(lower(coalesce(chiefcomplaint, '')), r'\p{L}+', 0)"
    )
    numeric_cols = [f"_number_{index}" for index in range(len(numeric_exprs))]
    encoded = stays.selectExpr(
        "*",
        f"array({', '.join(categorical_exprs)}) || {complaint_tokens_sql} AS _tokens",
        *[f"{sql} AS {name}" for sql, name in zip(numeric_exprs, numeric_cols)],
    )
    hashed = HashingTF(
        inputCol="_tokens",
        outputCol="_hashed",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(encoded)
    return VectorAssembler(
        inputCols=[*numeric_cols, "_hashed"], outputCol="features"
    ).transform(hashed)


def fit_triage_model(
    stays: DataFrame, label_col: str
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression for a boolean label on the output of `build_triage_table`.

    Rows with a null label are skipped, and `recent_arrivals` is used as a feature if present. Four pseudo-observations
    are added as a weak prior. They keep the fit well defined if a class never occurs, and the normal equations
    solvable if a feature is constant.
    """
    features_df = _with_features(stays.where(col(label_col).isNotNull()))
    train_df = features_df.select(
        "features", col(label_col).cast("double").alias("label")
    )
    n_features = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    pseudo_observations = create_small_df(
        stays.sparkSession,
        product([0.0, 0.01], [0.0, 1.0]),
        "level double, label double",
    )
    prior_df = pseudo_observations.select(
        array_to_vector(array_repeat("level", n_features)), "label"
    ).coalesce(1)
    # With this few features, iteratively reweighted least squares converges in a few passes; L-BFGS needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=L2_PENALTY, tol=1e-3, predictionCol="probability"
    )
    return regression.fit(materialize(train_df.union(prior_df)))


def save_triage_model(
    spark: SparkSession, model: GeneralizedLinearRegressionModel, output_dir: str
) -> None:
    """Save the model to `<output_dir>/model`, replacing any previous version."""
    path = next_version_path(spark, f"{output_dir}/model")
    model.save(path)
    mark_complete(spark, path)


def load_triage_model(
    spark: SparkSession, output_dir: str
) -> GeneralizedLinearRegressionModel:
    """Load the model written by `save_triage_model`."""
    return GeneralizedLinearRegressionModel.load(
        get_current_version(spark, f"{output_dir}/model")
    )


def score_stays(stays: DataFrame, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """Add the predicted `probability` of the outcome. Missing measurements are imputed with typical values."""
    return model.transform(_with_features(stays)).select(*stays.columns, "probability")
