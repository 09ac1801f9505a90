"""User profile and churn prediction jobs."""

from datetime import date

from pyspark.sql import DataFrame

from clickloom.functions import extend
from clickloom.jobs import JobResult, finish_job
from clickloom.models.churn import ChurnModel
from clickloom.models.scoring import LEADING_FACTORS, explode_factors
from clickloom.models.segments import RfmSpace
from clickloom.operators.evaluation import auc_report, classify
from clickloom.operators.ordering import with_sequential_id
from clickloom.operators.profiles import (
    DEFAULT_CUTOFF,
    labelled_behaviour,
    user_behaviour,
    with_rfm_scores,
)
from clickloom.operators.sampling import IS_TEST, IS_TRAIN, stratified_holdout
from clickloom.schemas import CHURN_PREDICTIONS, USER_PROFILE, Schema
from clickloom.sources.storage import (
    materialize,
    read_table,
    read_table_or_empty,
    replace_partitions,
    replace_table,
)

CHURN_FORECASTS = Schema(
    CHURN_PREDICTIONS, is_new="boolean", purchase_count="bigint", recency_days="int"
)

_IDS_PER_DATE = 10**11


def build_user_profiles(
    events: DataFrame, output_path: str, cutoff: date = DEFAULT_CUTOFF
) -> JobResult:
    """Build user profiles and overwrite the profile table.

    Values that overflow their column type are written as null. ``user_id`` is validated as a unique
    key before the table is overwritten.
    """
    users = materialize(labelled_behaviour(events, cutoff))
    n_rows, n_distinct_ids, churn_rate = users.selectExpr(
        "count(*)", "count(DISTINCT user_id)", "avg(is_churn)"
    ).first()
    if n_rows != n_distinct_ids:
        raise ValueError(
            f"{n_rows} profiles have only {n_distinct_ids} distinct user ids"
        )
    profiles = extend(
        RfmSpace(with_rfm_scores(users)).segment(), feature_dt=f"DATE '{cutoff}'"
    )
    cast_exprs = (
        f"try_cast({name} AS {data_type}) AS {name}"
        for name, data_type in USER_PROFILE.items()
    )
    replace_table(profiles.selectExpr(*cast_exprs), output_path)
    output_df = read_table(events.sparkSession, output_path, USER_PROFILE)
    return finish_job("profiles", output_df, users=n_rows, churn_rate=churn_rate)


def _fit_churn(events: DataFrame, cutoff: date) -> tuple[DataFrame, ChurnModel]:
    """Return the labelled users with their ``split``, and the model fitted on the training split."""
    users = stratified_holdout(
        materialize(labelled_behaviour(events, cutoff)), "user_id", "is_churn"
    ).rows
    return users, ChurnModel.fit(users.where(IS_TRAIN))


def _report_test_auc(predictions: DataFrame) -> dict:
    test_df = predictions.where(IS_TEST).selectExpr("churn_prob", "is_churn AS label")
    return auc_report(test_df, {"test_auc": "churn_prob"})


def evaluate_churn_model(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> JobResult:
    """Fit the churn model on the 80% training split, score all users and report the test AUC."""
    users, model = _fit_churn(events, cutoff)
    predictions = model.predict(users).select(
        "user_id", "is_churn", "split", "churn_prob"
    )
    return finish_job("churn model", predictions, **_report_test_auc(predictions))


def explain_churn(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return each user's top three factors, one per row, with their contributions to the log-odds of churn."""
    users, model = _fit_churn(events, cutoff)
    return explode_factors(model.predict(users), "user_id", "churn_prob")


def _write_predictions(
    model: ChurnModel, users: DataFrame, day: date, output_path: str, schema: Schema
) -> DataFrame:
    """Write one day's predictions and read them back. A rerun overwrites only that day's partition."""
    rounded_prob = f"CAST(churn_prob AS {schema['churn_probability']})"
    predictions = extend(
        model.predict(with_sequential_id(users, "user_id")),
        id=f"{day.toordinal() * _IDS_PER_DATE}L + serial",
        churn_probability=rounded_prob,
        prediction_label=f"if({classify(rounded_prob)} = 1, 'Yes', 'No')",
        predict_dt=f"DATE '{day}'",
        **{
            f"top_factor{rank + 1}": f"factors[{rank}].feature"
            for rank in range(LEADING_FACTORS)
        },
    )
    replace_partitions(schema.conform(predictions), output_path, ["predict_dt"])
    return read_table_or_empty(users.sparkSession, output_path, schema).where(
        f"predict_dt = DATE '{day}'"
    )


def train_churn_model(
    events: DataFrame, model_path: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit and save the churn model. Returns the labelled users with their ``split``."""
    users, model = _fit_churn(events, cutoff)
    model.save(events.sparkSession, model_path)
    return users


def predict_churn(
    events: DataFrame, model_path: str, output_path: str, cutoff: date = DEFAULT_CUTOFF
) -> JobResult:
    """Fit and save the churn model, then reload it and write its predictions for the cutoff date."""
    users = train_churn_model(events, model_path, cutoff)
    model = ChurnModel.load(events.sparkSession, model_path)
    predictions = _write_predictions(
        model, users, cutoff, output_path, CHURN_PREDICTIONS
    )
    return finish_job("churn", predictions, **_report_test_auc(model.predict(users)))


def forecast_churn(
    events: DataFrame,
    model_path: str,
    output_path: str,
    day: date,
    new_user_cutoff: date = DEFAULT_CUTOFF,
) -> JobResult:
    """Score all users active before ``day`` with the saved churn model. Requires no labels or training.

    ``is_new`` flags users with no events before ``new_user_cutoff``, which is usually the training cutoff.
    """
    model = ChurnModel.load(events.sparkSession, model_path)
    users = materialize(
        extend(
            user_behaviour(events, day), is_new=f"first_day >= DATE '{new_user_cutoff}'"
        )
    )
    predictions = _write_predictions(model, users, day, output_path, CHURN_FORECASTS)
    count_exprs = (
        "count(*) AS users",
        "count_if(is_new) AS newcomers",
        "count_if(prediction_label = 'Yes') AS at_risk",
    )
    return finish_job(
        "churn forecast",
        predictions,
        **predictions.selectExpr(*count_exprs).first().asDict(),
    )
