"""Detect wages that were probably entered in the wrong unit.

Log wage is modelled as the sum of a global baseline, a job effect, and a linear trend in start date for
each pay structure. The effects are estimated by backfitting, each with one grouped aggregation of the
partial residuals, and are kept in DataFrames because there may be as many jobs as contracts. Rows with
large residuals get near-zero weight, so outliers do not bias the model used to detect them. The per-job
median is the best predictor when pay follows a simple scale, so it is used unless the effects model
clearly outperforms it on a validation split of the training data.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join
from resettle.operators.numbering import number_rows
from resettle.runtime import materialize, run_concurrently
from resettle.sources.tables import SourceLike, open_source

OUTLIER_FACTOR = 10

# Hold out every fifth contract from training, so that the model's error can be measured.
HOLDOUT_MODULUS = 5

# Row weight: 1 for a zero residual, about 0.5 when off by a factor of 2.6, and below 1% at a factor of 100.
_ROBUST_WEIGHT_EXPR = "pow(1 + pow((log_wage - predicted) / 1.5, 2), -2)"

# Ridge penalty on the intercept, as a pseudo-count of zero-effect rows. Shrinks rare pay structures towards zero.
_PRIOR_ROWS = 0.25

# Ridge penalty on the slope, in squared years.
_PRIOR_SPREAD = 50.0

# The effects model's validation error must be below this fraction of the median model's, so it isn't chosen by chance.
_MODEL_SELECTION_RATIO = 0.85


@dataclass(frozen=True)
class WageModel:
    """A fitted wage model. Start dates are in years since 1970 and are clamped to the range seen in training."""

    level: float
    first_year: float
    mean_year: float
    last_year: float
    jobs: DataFrame | None = None
    structures: DataFrame | None = None

    def predict(self, contracts: DataFrame) -> DataFrame:
        """Add ``predicted``, the expected log wage, along with its component terms."""
        year = f"coalesce(unix_date(date_start) / 365.25D, {self.mean_year}D)"
        # Wrap the join keys in structs so that a null job or structure matches like any other value.
        features = contracts.selectExpr(
            "*",
            f"least(greatest({year}, {self.first_year}D), {self.last_year}D) - ({self.mean_year}D) AS years",
            "struct(job_id) AS job",
            "struct(structure_type_id) AS structure",
        )
        joined = features
        job_term = "0D"
        structure_term = "0D"
        if self.jobs is not None:
            joined = lookup_join(joined, self.jobs, "job")
            job_term = "coalesce(effect, 0)"
        if self.structures is not None:
            joined = lookup_join(
                joined, self.structures, "structure", keys_like=features
            )
            structure_term = "coalesce(intercept + slope * years, 0)"
        return joined.selectExpr(
            *features.columns,
            f"{job_term} AS job_term",
            f"{structure_term} AS structure_term",
            f"{self.level}D + {job_term} + {structure_term} AS predicted",
        )


def flag_wage_outliers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare each positive wage with the expected wage for its job, pay structure and start date.

    A wage is flagged as ``suspect`` if the two differ by more than a factor of ten. Rows marked ``held_out``
    are scored like all others but excluded from training.
    """
    contracts = open_source(spark, source).table("hr_contract").filter("wage > 0")
    dataset = contracts.selectExpr(
        "id",
        "wage",
        f"id % {HOLDOUT_MODULUS} = 0 AS held_out",
        "job_id",
        "structure_type_id",
        "date_start",
    )
    model = fit_wages(dataset.filter("NOT held_out"))
    # Round away floating-point error from the log/exp round trip, so that a median equals the original wage.
    expected_wage = "greatest(round(exp(predicted), 6), 1E-6) AS expected_wage"
    predictions = model.predict(dataset).selectExpr(
        "id", "wage", "held_out", expected_wage
    )
    return predictions.withColumn(
        "suspect",
        F.expr(
            f"wage > expected_wage * {OUTLIER_FACTOR} OR wage < expected_wage / {OUTLIER_FACTOR}"
        ),
    )


def fit_wages(contracts: DataFrame) -> WageModel:
    """Select the effects or median model by validation error and fit it to ``contracts``.

    Wages must be positive. If the input is empty, the model predicts a wage of 1.
    """
    is_validation = F.xxhash64("id") % 4 == 0

    def evaluate(fit: Callable[[DataFrame], WageModel]) -> float:
        predictions = fit(contracts.filter(~is_validation)).predict(
            contracts.filter(is_validation)
        )
        return (
            predictions.selectExpr(
                "round(percentile_approx(abs(ln(wage) - predicted), 0.5), 9)"
            ).first()[0]
            or 0.0
        )

    futures = run_concurrently(
        contracts.sparkSession,
        (partial(evaluate, fit) for fit in (_fit_effects, _fit_medians)),
    )
    effects_error, medians_error = (future.result() for future in futures)
    return (
        _fit_effects(contracts)
        if effects_error < _MODEL_SELECTION_RATIO * medians_error
        else _fit_medians(contracts)
    )


def _fit_medians(contracts: DataFrame) -> WageModel:
    """Fit the exact median wage per job, falling back to the global median for unknown jobs.

    The sort is distributed, so no single task has to sort all of a job's wages.
    """
    wages = contracts.selectExpr(
        "explode(array_distinct(array(job_id, NULL))) AS job_id", "double(wage) AS wage"
    )
    ranked = number_rows(wages, ["job_id", "wage"])
    bound_sums = ranked.groupBy("job_id").agg(
        F.expr("min(position) + max(position) AS ends")
    )
    middle_rows = ranked.join(
        bound_sums.selectExpr(
            "explode(array(ends DIV 2, (ends + 1) DIV 2)) AS position"
        ),
        "position",
    )
    medians = materialize(
        middle_rows.groupBy("job_id").agg(F.expr("ln(avg(wage)) AS median")),
        "job-medians",
    )
    baseline = medians.filter("job_id IS NULL").agg(F.max("median")).first()[0] or 0.0
    return WageModel(
        baseline,
        0,
        0,
        0,
        medians.selectExpr(
            "struct(job_id) AS job", f"median - ({baseline}D) AS effect"
        ),
    )


def _fit_effects(contracts: DataFrame) -> WageModel:
    train_df = contracts.selectExpr(
        "job_id", "structure_type_id", "date_start", "ln(wage) AS log_wage"
    )
    year_exprs = (
        f"coalesce({agg_func}(unix_date(date_start) / 365.25D), 0)"
        for agg_func in ("min", "avg", "max")
    )
    baseline, *year_stats = train_df.selectExpr(
        "round(percentile_approx(log_wage, 0.5), 1)", *year_exprs
    ).first()
    if baseline is None:
        return WageModel(0.0, *year_stats)

    # The median of one or two wages may itself be an outlier, so initialize those jobs at the global baseline.
    medians = train_df.groupBy(F.expr("struct(job_id) AS job")).agg(
        F.expr(
            f"if(count(*) > 2, percentile_approx(log_wage, 0.5) - ({baseline}D), 0) AS effect"
        )
    )
    model = WageModel(baseline, *year_stats, jobs=materialize(medians, "job-medians"))
    model = replace(
        model,
        structures=materialize(
            _fit_structure_effects(model.predict(train_df)), "structure-effects"
        ),
    )
    return replace(model, jobs=_fit_job_effects(model.predict(train_df)))


def _fit_job_effects(predictions: DataFrame) -> DataFrame:
    """Estimate each job's effect as the weighted mean of its partial residuals, shrunk towards zero.

    Shrinkage depends on the ratio of within-job to between-job variance. There is none if the job determines the wage.
    """
    residuals = predictions.selectExpr(
        "job", f"{_ROBUST_WEIGHT_EXPR} AS w", "log_wage - predicted + job_term AS rest"
    )
    agg_exprs = (
        "count(*) AS n",
        "sum(w) AS w",
        "sum(w * rest) AS y",
        "sum(w * rest * rest) AS yy",
    )
    job_stats = materialize(
        residuals.groupBy("job").agg(*map(F.expr, agg_exprs)), "job-sums"
    )
    within_var = "try_divide(sum(yy - y * y / w), sum(w - w / n))"
    between_var = "try_divide(sum(y * y / w), sum(w))"
    shrinkage = job_stats.selectExpr(
        f"abs(coalesce(try_divide({within_var}, {between_var}), {_PRIOR_ROWS}D))"
    ).first()[0]
    return job_stats.select(
        "job", (F.col("y") / (F.col("w") + shrinkage)).alias("effect")
    )


def _fit_structure_effects(predictions: DataFrame) -> DataFrame:
    """Fit a weighted ridge regression of the partial residuals on start date for each pay structure."""
    residuals = predictions.selectExpr(
        "structure",
        "years",
        f"{_ROBUST_WEIGHT_EXPR} AS w",
        "log_wage - predicted + structure_term AS rest",
    )
    structure_stats = residuals.groupBy("structure").agg(
        F.expr(f"sum(w) + {_PRIOR_ROWS}D AS n"),
        F.expr("sum(w * years) AS x"),
        F.expr("sum(w * rest) AS y"),
        F.expr(f"sum(w * years * years) + {_PRIOR_SPREAD}D AS xx"),
        F.expr("sum(w * years * rest) AS xy"),
    )
    return structure_stats.selectExpr(
        "structure",
        "(xx * y - x * xy) / (n * xx - x * x) AS intercept",
        "(n * xy - x * y) / (n * xx - x * x) AS slope",
    )
