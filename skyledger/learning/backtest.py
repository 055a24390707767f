"""Rolling backtest of the day model against the constant prevalence baseline."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.errors import QualityGateError
from skyledger.functions.expressions import literal
from skyledger.learning.features import DayTable
from skyledger.learning.metrics import compare_models
from skyledger.learning.model import fit_day_model
from skyledger.session import run_in_parallel
from skyledger.sources.documents import Document, from_documents

FOLDS = 4
FOLD_DAYS = 90

_COLUMNS = {
    "fold": "int",
    "test_start": "date",
    "test_end": "date",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "positives": "bigint",
    "baseline_brier": "double",
    "model_brier": "double",
    "model_average_precision": "double",
}


def backtest(
    features: DayTable, folds: int = FOLDS, fold_days: int = FOLD_DAYS
) -> DataFrame:
    """Evaluate the last `folds` windows, fitting each fold's scaler and model on earlier days.

    Fold 1 is the oldest. Folds run in parallel. A fold is omitted if it has no verified test
    rows or its training set fails the quality checks.
    """
    spark = features.rows.sparkSession
    num_days = len(features.days)
    tasks = [
        partial(
            _evaluate_fold, fold, features[:start], features[start : start + fold_days]
        )
        for fold, start in enumerate(
            range(num_days - folds * fold_days, num_days, fold_days), start=1
        )
        if start > 0
    ]
    return from_documents(
        spark, [row for row in run_in_parallel(spark, tasks) if row], _COLUMNS
    )


def _evaluate_fold(fold: int, training: DayTable, window: DayTable) -> Document:
    try:
        model = fit_day_model(training.verified)
    except QualityGateError:
        return {}
    models = {"model": model.probability, "baseline": literal(model.prevalence)}
    metrics = compare_models(window.verified, models)
    if not metrics:
        return {}
    return {
        "fold": fold,
        "test_start": window.days[0],
        "test_end": window.days[-1],
        "train_rows": model.train_rows,
        "test_rows": metrics["model"]["test_rows"],
        "positives": metrics["model"]["positives"],
        "baseline_brier": metrics["baseline"]["brier_score"],
        "model_brier": metrics["model"]["brier_score"],
        "model_average_precision": metrics["model"]["average_precision"],
    }
