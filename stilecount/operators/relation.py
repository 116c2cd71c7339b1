"""Income per zone and the zone relation of positives, income and traffic fall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def padded_zone(c: str = "zipcode"):
    """A numeric ZIP as 5-character text with its leading zeros restored."""
    return F.format_string("%05d", F.col(c))


def clean_income(zip_income: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Income rows whose padded ZIP is one of the city's zones; repeats stay repeated."""
    allowed = city_zones.select(F.col("zone").alias("zipcode"))
    rows = zip_income.select(
        "state",
        padded_zone("zipcode").alias("zipcode"),
        "num_returns",
        "agi_total",
        "income_total",
        "taxable_total",
        "avg_taxable",
        "avg_income",
    )
    return rows.join(allowed, "zipcode", "left_semi").select(
        "state", "zipcode", "num_returns", "agi_total", "income_total", "taxable_total", "avg_taxable", "avg_income"
    )


def zone_relation(case_total: DataFrame, income: DataFrame, decrease: DataFrame) -> DataFrame:
    """Inner join per zone of positives, average income and decrease rate.

    A zone repeated in the income table gives one row per income row.
    """
    incomes = income.select(F.col("zipcode").alias("zone"), F.col("avg_income").alias("income"))
    return (
        case_total.select("zone", "positive")
        .join(incomes, "zone", "inner")
        .join(decrease.select("zone", "rate"), "zone", "inner")
        .select("zone", "positive", "income", "rate")
    )


def _complete(relation: DataFrame) -> DataFrame:
    return relation.where(F.col("rate").isNotNull() & F.col("income").isNotNull() & F.col("positive").isNotNull())


def relation_correlation(relation: DataFrame) -> DataFrame:
    """Pearson correlation of rate with income and with positives across relation rows.

    One distributed aggregation; fewer than 2 rows or a zero variance gives NULL.
    """
    rows = _complete(relation).select(
        F.col("rate").cast("double").alias("y"),
        F.col("income").cast("double").alias("a"),
        F.col("positive").cast("double").alias("b"),
    )
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("y").alias("vy"),
        F.var_pop("a").alias("va"),
        F.var_pop("b").alias("vb"),
        F.covar_pop("y", "a").alias("ca"),
        F.covar_pop("y", "b").alias("cb"),
    )

    def guarded(c: str, v: str):
        # The ratio is only evaluated where both variances are positive.
        ok = (F.col("n") >= 2) & (F.col("vy") > 0) & (F.col(v) > 0)
        return F.when(ok, F.col(c) / F.sqrt(F.col("vy") * F.col(v)))

    return stats.select("n", guarded("ca", "va").alias("corr_income"), guarded("cb", "vb").alias("corr_positive"))


def relation_linear_fit(relation: DataFrame) -> DataFrame:
    """Least-squares fit rate = intercept + coef_income * income + coef_positive * positive.

    Solves the centred normal equations from one aggregation of co-moments,
    so it scales with the rows and never gathers them. Fewer than 3 rows or a
    singular design gives NULL for all but ``n``.
    """
    rows = _complete(relation).select(
        F.col("rate").cast("double").alias("y"),
        F.col("income").cast("double").alias("a"),
        F.col("positive").cast("double").alias("b"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("a").alias("ma"),
        F.avg("b").alias("mb"),
        F.covar_pop("a", "a").alias("saa"),
        F.covar_pop("b", "b").alias("sbb"),
        F.covar_pop("a", "b").alias("sab"),
        F.covar_pop("a", "y").alias("say"),
        F.covar_pop("b", "y").alias("sby"),
        F.covar_pop("y", "y").alias("syy"),
    )
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    scale = F.col("saa") * F.col("sbb")
    solvable = (F.col("n") >= 3) & (scale > 0) & (F.abs(det) > F.lit(1e-12) * scale)
    coef_a = (F.col("sbb") * F.col("say") - F.col("sab") * F.col("sby")) / det
    coef_b = (F.col("saa") * F.col("sby") - F.col("sab") * F.col("say")) / det
    fitted = m.select(
        "n",
        solvable.alias("_ok"),
        "my",
        "ma",
        "mb",
        "say",
        "sby",
        "syy",
        F.when(solvable, coef_a).alias("coef_income"),
        F.when(solvable, coef_b).alias("coef_positive"),
    )
    intercept = F.col("my") - F.col("coef_income") * F.col("ma") - F.col("coef_positive") * F.col("mb")
    explained = F.col("coef_income") * F.col("say") + F.col("coef_positive") * F.col("sby")
    r2 = F.when(F.col("syy") > 0, explained / F.col("syy"))
    return fitted.select(
        "n",
        F.when(F.col("_ok"), intercept).alias("intercept"),
        "coef_income",
        "coef_positive",
        F.when(F.col("_ok"), r2).alias("r2"),
    )
