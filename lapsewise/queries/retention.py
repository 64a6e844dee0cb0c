"""Queries for account lifetimes, retention curves and player lifetime value."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.logistic import monthly_hazard_coefficients
from lapsewise.operators import cleaning, concordance, lifetimes, scores, survival
from lapsewise.plans import preparation, studies, training
from lapsewise.queries import inputs
from lapsewise.schemas import SEGMENT_KEY
from lapsewise.workspace import new_folder


def account_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's lifetime, churn flag and quick-churn label."""
    return preparation.derive_lifetimes(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def label_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, churn flag and quick-churn label for the five lowest account IDs."""
    return lifetimes.preview_labels(inputs.lifetimes(spark, data_dir))


def cohort_quick_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quick-churn rate per partner and monthly cohort."""
    return lifetimes.compute_cohort_churn_rates(inputs.lifetimes(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier retention curve for months 0 to 60."""
    return survival.compute_kaplan_meier(inputs.lifetimes(spark, data_dir))


def segment_retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention curve and median lifetime per partner and state."""
    curves_df = survival.compute_kaplan_meier(
        inputs.lifetimes(spark, data_dir), SEGMENT_KEY
    )
    return survival.with_median_lifetime(curves_df, SEGMENT_KEY).drop("censored")


def survival_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a retention curve on 80% of accounts and return it with its errors on the holdout set."""
    return training.fit_survival_baseline(
        spark, inputs.build_cleaned_table(spark, data_dir), new_folder(spark)
    )


def active_account_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active account's baseline probability of churning within 1, 3, 6 and 12 months."""
    lifetimes_df = inputs.lifetimes(spark, data_dir)
    return survival.compute_conditional_churn(
        lifetimes_df, survival.fit_survival_curve(lifetimes_df)
    )


def horizon_brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall survival curve's Brier score per partner at horizons of 1, 3, 6 and 12 months."""
    lifetimes_df = inputs.lifetimes(spark, data_dir)
    return survival.compute_horizon_brier(
        lifetimes_df, survival.fit_survival_curve(lifetimes_df), ["partner_id"]
    )


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance index of first-month amounts and the served score against player lifetime."""
    accounts_df = inputs.accounts(spark, data_dir).rows
    return concordance.compare_scorers(accounts_df, inputs.predictions(spark, data_dir))


def expected_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected player lifetime value for each partner."""
    return survival.lifetime_value(
        cleaning.tenured_rows(inputs.read_raw_activity(spark, data_dir))
    )


def scored_player_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored player's expected net revenue from their latest quick-churn probability."""
    cleaned_df = cleaning.tenured_rows(inputs.read_raw_activity(spark, data_dir))
    return survival.compute_expected_player_values(
        cleaned_df, scores.get_latest_scores(inputs.predictions(spark, data_dir))
    )


def parametric_survival_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull retention curve for each partner."""
    return survival.fit_weibull(inputs.lifetimes(spark, data_dir))


def monthly_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for the monthly churn hazard and return its coefficients."""
    return monthly_hazard_coefficients(inputs.accounts(spark, data_dir).rows)


def survival_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an individual retention curve for each account."""
    return studies.fit_individual_curves(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )
