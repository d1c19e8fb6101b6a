"""Regression studies on the indicator panel and the daily and monthly
epidemic series.

They measure association, not cause. Per jurisdiction, missing cases become
0 and each response's gaps take its mean over the jurisdiction's rows
(filled rows then count as observations; ``filled`` reports how many).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftershock.operators import stats
from aftershock.operators.periods import filter_period
from aftershock.plans.employment import employment_excess, label
from aftershock.plans.epidemic import epidemic_daily_clean
from aftershock.plans.panel import kept_panel
from aftershock.plans.shelter import shelter_census
from aftershock.session import persist_table
from aftershock.sources.calendar import calendar_spine
from aftershock.sources.extracts import Extracts

KEYS = ["jurisdiction"]
# The studies of panel columns on monthly cases, with their responses.
PANEL_STUDIES = {
    "enrollment_study": ["chip_enrollees", "medicaid_enrollees"],
    "hardship_study": ["homeless", "employed"],
    "public_safety_study": ["arrest_count", "shooting_count"],
    "bed_study": ["nursing_per_hosp", "ventilator_per_hosp"],
}
FLAG = "__filled"
STUDY_COLUMNS = ["jurisdiction", "response", "n", "filled", "slope", "intercept", "slope_se", "intercept_se",
                 "t", "p", "r2", "r"]
# Columns of the anxiety model: the response, then the five predictors.
ANXIETY_RESPONSE = "anxiety_score"
ANXIETY_PREDICTORS = ["nursing_per_hosp", "arrest_count", "employed", "chip_enrollees", "medicaid_enrollees"]
VIF_COLUMNS = ["anxiety_score", "nursing_per_hosp", "ventilator_per_hosp", "arrest_count", "employed",
               "chip_enrollees", "medicaid_enrollees"]


def prepared(panel: DataFrame, responses: list[str], predictor: str = "cases") -> DataFrame:
    """Panel rows with the predictor's NULLs as 0 and each response mean-filled
    per jurisdiction (with a ``<response>__filled`` flag)."""
    return stats.mean_fill(panel, KEYS, responses, zero=[predictor], filled_suffix=FLAG)


def simple_study(panel: DataFrame, responses: list[str], predictor: str = "cases") -> dict[str, DataFrame]:
    """Least squares of each response on the predictor per jurisdiction.

    Returns 'fit' (one row per jurisdiction and response), 'correlations'
    (predictor and responses, both orders) and 'bands' (fitted line with its
    95% band on a 100-point grid per response).
    """
    rows = prepared(panel, responses, predictor)
    moments = stats.simple_moments(rows, KEYS, predictor, responses, filled_suffix=FLAG)
    fit = stats.simple_fit(moments)
    table = fit.select("jurisdiction", "response", F.col("rows").cast("bigint").alias("n"),
                       F.col("filled").cast("bigint"), "slope", "intercept", "slope_se", "intercept_se", "t",
                       "p", "r2", "r")
    bands = stats.regression_band(fit, [*KEYS, "response"])
    corr = stats.correlation_matrix(rows, KEYS, [predictor, *responses])
    return {"fit": table, "correlations": corr, "bands": bands}


def arrests_on_cases(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prepared rows and the fit of arrest_count on cases."""
    responses = ["chip_enrollees", "medicaid_enrollees", "arrest_count", "shooting_count"]
    rows = prepared(panel, responses)
    fit = stats.simple_fit(stats.simple_moments(rows, KEYS, "cases", ["arrest_count"]))
    return rows, fit


def anxiety_inputs(panel: DataFrame, scaled: bool) -> DataFrame:
    """The anxiety model's columns mean-filled per jurisdiction, and min-max
    scaled over the jurisdiction's rows when ``scaled``."""
    cols = [ANXIETY_RESPONSE, *ANXIETY_PREDICTORS]
    rows = stats.mean_fill(panel, KEYS, VIF_COLUMNS)
    if scaled:
        rows = stats.minmax_scale(rows, KEYS, {c: c for c in cols})
    return rows


def anxiety_model(panel: DataFrame) -> dict[str, DataFrame]:
    """Scaled anxiety on five scaled indicators per jurisdiction.

    Returns 'coefficients', 'fit' (n, R², adjusted R², F, log-likelihood,
    AIC, BIC), 'correlations' and 'vif' of the seven filled columns, the
    ventilator ratio included. The filled columns and the moments are worked out once.
    """
    filled = persist_table(anxiety_inputs(panel, scaled=False).select("jurisdiction", "date", *VIF_COLUMNS), "anxiety-inputs")
    scaled = stats.minmax_scale(filled, KEYS, {c: c for c in [ANXIETY_RESPONSE, *ANXIETY_PREDICTORS]})
    moments = persist_table(stats.series_moments(scaled, KEYS, [ANXIETY_RESPONSE, *ANXIETY_PREDICTORS]), "anxiety-moments")
    return {
        "coefficients": stats.coefficient_table(moments, KEYS, ANXIETY_PREDICTORS),
        "fit": stats.fit_summary(moments, KEYS, ANXIETY_PREDICTORS),
        "correlations": stats.correlation_matrix(filled, KEYS, VIF_COLUMNS),
        "vif": stats.variance_inflation(filled, KEYS, VIF_COLUMNS),
    }


def anxiety_model_residuals(panel: DataFrame) -> DataFrame:
    """Fitted value and residual of scaled anxiety per jurisdiction and date, beside the scaled predictors."""
    scaled = persist_table(anxiety_inputs(panel, scaled=True).select(*KEYS, "date", ANXIETY_RESPONSE, *ANXIETY_PREDICTORS),
                           "anxiety-inputs")
    coefficients = stats.multiple_ols(scaled, KEYS, ANXIETY_PREDICTORS, ANXIETY_RESPONSE)
    found = stats.model_residuals(scaled, coefficients, KEYS, ANXIETY_PREDICTORS, ANXIETY_RESPONSE, "date")
    return found.join(scaled.drop(ANXIETY_RESPONSE), [*KEYS, "date"])


def anxiety_model_diagnostics(residuals: DataFrame) -> DataFrame:
    """Whether the anxiety model's standard errors can be trusted: autocorrelation,
    normality and conditioning per jurisdiction, from `anxiety_model_residuals`.
    NULL where there is no fit."""
    shape = stats.residual_shape(residuals, KEYS, "date").withColumnRenamed("n", "fits")
    rows = residuals.groupBy(*KEYS).agg(F.count("*").alias("n"))
    out = rows.join(shape, KEYS, "left").join(stats.condition_numbers(residuals, KEYS, ANXIETY_PREDICTORS), KEYS, "left")
    out = out.withColumns({"omnibus": stats.omnibus(F.col("skew"), F.col("kurtosis"), F.col("n")),
                           "cond_no": F.when(F.col("fits") > 0, F.col("cond_no"))})
    return out.select("jurisdiction", "n", "durbin_watson", "omnibus", F.exp(-F.col("omnibus") / 2).alias("omnibus_p"), "skew",
                      "kurtosis", "jarque_bera", "jb_p", "cond_no")


# Employment columns of the sector study, by published industry name.
SECTOR_INDUSTRIES = ["Total Nonfarm", "Total Private", "Educational and Health Services",
                     "Professional and Business Services", "Financial Activities", "Leisure and Hospitality",
                     "Retail Trade"]
SECTOR_FITS = ["Total Nonfarm", "Educational and Health Services", "Professional and Business Services",
               "Leisure and Hospitality", "Retail Trade"]


def sector_rows(employment: DataFrame, clean: DataFrame, start: str = "2020-02-01",
                end: str = "2020-10-01") -> DataFrame:
    """Per jurisdiction and month in range: monthly cases, hospitalisations,
    deaths (with probable) and the employment value of seven industries."""
    excess = employment_excess(employment, clean, start, end)
    labels = [label(i) for i in SECTOR_INDUSTRIES]
    wide = excess.where(F.col("industry").isin(labels)).groupBy("jurisdiction", "date").pivot("industry", labels) \
        .agg(F.max("value"))
    epi = clean.groupBy("jurisdiction", F.trunc("date", "MM").alias("date")).agg(
        F.sum("case_count").alias("cases"), F.sum("hosp_count").alias("hospitalizations"),
        F.sum(F.col("death_count") + F.col("death_count_prob")).alias("deaths"))
    return wide.join(filter_period(epi, "date", start, end), ["jurisdiction", "date"], "left")


def sector_employment_study(employment: DataFrame, clean: DataFrame) -> dict[str, DataFrame]:
    rows = sector_rows(employment, clean)
    cols = ["cases", "hospitalizations", "deaths", *[label(i) for i in SECTOR_INDUSTRIES]]
    fits = [label(i) for i in SECTOR_FITS]
    fit = stats.simple_fit(stats.simple_moments(rows, KEYS, "cases", fits))
    return {"correlations": stats.correlation_matrix(rows, KEYS, cols, digits=2),
            "bands": stats.regression_band(fit, [*KEYS, "response"]), "fit": fit}


def shelter_rows(shelter: DataFrame, clean: DataFrame, start: str = "2020-02-29",
                 end: str = "2020-11-23") -> DataFrame:
    """Per jurisdiction (of either table) and day in range: the epidemic
    running totals and the raw sheltered adults and children."""
    keys = shelter.select("jurisdiction").union(clean.select("jurisdiction"))
    days = calendar_spine(keys, start, end)
    census = shelter_census(shelter).select("jurisdiction", "date", "adults", "children")
    epi = clean.select("jurisdiction", "date", "cum_case_count", "cum_hosp_count", "cum_death_count")
    return days.join(epi, ["jurisdiction", "date"], "left").join(census, ["jurisdiction", "date"], "left")


def shelter_study(shelter: DataFrame, clean: DataFrame) -> dict[str, DataFrame]:
    rows = shelter_rows(shelter, clean)
    cols = ["cum_case_count", "cum_hosp_count", "cum_death_count", "adults", "children"]
    fit = stats.simple_fit(stats.simple_moments(rows, KEYS, "cum_case_count", ["adults", "children"]))
    return {"correlations": stats.correlation_matrix(rows, KEYS, cols, digits=2),
            "bands": stats.regression_band(fit, [*KEYS, "response"]), "fit": fit}


def fitted_lines(panel: DataFrame, employment: DataFrame, shelter: DataFrame, clean: DataFrame) -> DataFrame:
    """The fitted line and 95% band of every response of the six studies on
    cases, 100 points each. Each study's correlations are stored beside its lines.
    Lines that cannot be fitted have no rows."""
    studies = {name: simple_study(panel, responses) for name, responses in PANEL_STUDIES.items()}
    studies["sector_employment_study"] = sector_employment_study(employment, clean)
    studies["shelter_study"] = shelter_study(shelter, clean)
    lines = []
    for name, study in studies.items():
        tables = stored({part: study[part] for part in ("bands", "correlations")}, name)
        lines.append(tables["bands"].where("lower is not null").select(
            "jurisdiction", F.lit(name).alias("study"), "response", "point", "x", "fit", "lower", "upper"))
    return reduce(DataFrame.unionByName, lines)


def stored(study: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """A study's tables, written to the shared folder and read back."""
    return {part: persist_table(table, f"{name}-{part}") for part, table in study.items()}


# ---------------------------------------------------------------- jobs


def run_enrollment_study(spark: SparkSession, source: str) -> DataFrame:
    return stored(simple_study(kept_panel(spark, source), PANEL_STUDIES["enrollment_study"]), "enrollment_study")["fit"]


def run_hardship_study(spark: SparkSession, source: str) -> DataFrame:
    return stored(simple_study(kept_panel(spark, source), PANEL_STUDIES["hardship_study"]), "hardship_study")["fit"]


def run_public_safety_study(spark: SparkSession, source: str) -> DataFrame:
    return stored(simple_study(kept_panel(spark, source), PANEL_STUDIES["public_safety_study"]), "public_safety_study")["fit"]


def run_bed_study(spark: SparkSession, source: str) -> DataFrame:
    return stored(simple_study(kept_panel(spark, source), PANEL_STUDIES["bed_study"]), "bed_study")["fit"]


def run_anxiety_model(spark: SparkSession, source: str) -> DataFrame:
    return stored(anxiety_model(kept_panel(spark, source)), "anxiety_model")["coefficients"]


def run_anxiety_model_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    return anxiety_model_diagnostics(persist_table(anxiety_model_residuals(kept_panel(spark, source)), "anxiety-residuals"))


def run_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    cols = ["cases", "chip_enrollees", "medicaid_enrollees", "homeless", "employed", "arrest_count",
            "shooting_count"]
    return stats.correlation_matrix(kept_panel(spark, source), KEYS, cols)


def run_minmax_scale(spark: SparkSession, source: str) -> DataFrame:
    scaled = stats.minmax_scale(kept_panel(spark, source), KEYS,
                                {"anxiety_score": "anxiety_scaled", "employed": "employed_scaled"})
    return scaled.select("jurisdiction", "date", "anxiety_scaled", "employed_scaled")


def run_fill_mean(spark: SparkSession, source: str) -> DataFrame:
    from aftershock.operators.windows import fill_mean
    filled = fill_mean(kept_panel(spark, source), KEYS, {"anxiety_score": "anxiety_filled"},
                       flags={"anxiety_score": "was_filled"})
    return filled.select("jurisdiction", "date", "anxiety_filled", "was_filled")


def run_multi_response_slopes(spark: SparkSession, source: str) -> DataFrame:
    responses = ["chip_enrollees", "medicaid_enrollees", "arrest_count", "shooting_count"]
    rows = prepared(kept_panel(spark, source), responses)
    fit = stats.simple_fit(stats.simple_moments(rows, KEYS, "cases", responses), line_needs_residual_df=False)
    return fit.select("jurisdiction", "response", "slope", "intercept")


def run_simple_ols(spark: SparkSession, source: str) -> DataFrame:
    _, fit = arrests_on_cases(kept_panel(spark, source))
    return stats.simple_coefficients(fit, KEYS, "cases")


def run_fitted_values(spark: SparkSession, source: str) -> DataFrame:
    rows, fit = arrests_on_cases(kept_panel(spark, source))
    return stats.fitted_values(rows, fit, KEYS, "cases", "arrest_count", "date")


def run_residual_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    rows, fit = arrests_on_cases(kept_panel(spark, source))
    resid = stats.fitted_values(rows, fit, KEYS, "cases", "arrest_count", "date")
    return stats.residual_diagnostics(resid, rows, KEYS, "date", "cases")


def run_regression_band(spark: SparkSession, source: str) -> DataFrame:
    _, fit = arrests_on_cases(kept_panel(spark, source))
    return stats.regression_band(fit, KEYS)


def run_bootstrap_regression_band(spark: SparkSession, source: str) -> DataFrame:
    rows, _ = arrests_on_cases(kept_panel(spark, source))
    return stats.bootstrap_band(rows, KEYS, "cases", "arrest_count", "date")


def run_multiple_ols(spark: SparkSession, source: str) -> DataFrame:
    rows = anxiety_inputs(kept_panel(spark, source), scaled=False)
    return stats.multiple_ols(rows, KEYS, ANXIETY_PREDICTORS, ANXIETY_RESPONSE)


def run_fit_statistics(spark: SparkSession, source: str) -> DataFrame:
    rows = anxiety_inputs(kept_panel(spark, source), scaled=False)
    return stats.fit_statistics(rows, KEYS, ANXIETY_PREDICTORS, ANXIETY_RESPONSE)


def run_variance_inflation(spark: SparkSession, source: str) -> DataFrame:
    rows = anxiety_inputs(kept_panel(spark, source), scaled=False)
    return stats.variance_inflation(rows, KEYS, VIF_COLUMNS)


def run_sector_employment_study(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    clean = epidemic_daily_clean(ex.table("epidemic_daily"), districts=False)
    return stored(sector_employment_study(ex.table("employment_monthly"), clean), "sector_employment_study")["correlations"]


def run_shelter_study(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    clean = epidemic_daily_clean(ex.table("epidemic_daily"), districts=False)
    return stored(shelter_study(ex.table("shelter_daily"), clean), "shelter_study")["correlations"]


def run_study_fitted_lines(spark: SparkSession, source: str) -> DataFrame:
    ex = Extracts(spark, source)
    clean = persist_table(epidemic_daily_clean(ex.table("epidemic_daily"), districts=False), "clean-feed")
    return fitted_lines(kept_panel(spark, source), ex.table("employment_monthly"), ex.table("shelter_daily"), clean)
