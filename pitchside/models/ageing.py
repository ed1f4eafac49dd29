"""Model player ratings as a function of age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.analytics.register import ROLES, with_profile
from pitchside.functions.utc import date_of

DAYS_PER_YEAR = 365.25
YOUNGEST, PRIME_AGE, OLDEST = 15, 27, 45


def fit_age_curves(history: DataFrame, players: DataFrame) -> DataFrame:
    """Fit a least-squares quadratic of rating on `x` = age - 27 for each role, returning coefficients and RMSE.

    Ratings are pre-aggregated by role and age in days, leaving at most 11,000 rows per role regardless of input size.
    The fit projects onto an orthogonalised basis of 1, x and x^2, which is numerically stable for narrow age ranges.
    """
    ratings = history.select("match_id", "player_id", "kickoff", "rating")
    observations = with_profile(ratings, players, "player_role", "birth_date")
    age = F.datediff(date_of("kickoff"), date_of("birth_date")) / DAYS_PER_YEAR
    age_stats = (
        observations.filter(
            F.col("player_role").isin(*ROLES) & age.between(YOUNGEST, OLDEST)
        )
        .groupBy("player_role", (age - PRIME_AGE).alias("x"))
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("y"),
            F.var_pop("rating").alias("scatter"),
        )
    )
    role_window = Window.partitionBy("player_role")

    def project_onto(value: str, basis: str) -> Column:
        dot_product = F.expr(f"sum(n * ({value}) * {basis})")
        squared_norm = F.expr(f"sum(n * {basis} * {basis})")
        return F.try_divide(
            dot_product.over(role_window), squared_norm.over(role_window)
        )

    fitted = (
        age_stats.withColumns(
            {"mean_x": project_onto("x", "1"), "level": project_onto("y", "1")}
        )
        .withColumn("linear", F.expr("x - mean_x"))
        .withColumns(
            {
                "slope": project_onto("y - level", "linear"),
                "spread": project_onto("linear * linear", "1"),
                "skew": project_onto("linear * linear", "linear"),
            }
        )
        .withColumn("square", F.expr("linear * linear - skew * linear - spread"))
        .withColumn("bend", project_onto("y - level - slope * linear", "square"))
    )
    return (
        fitted.groupBy("player_role")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(
                "max(level - slope * mean_x + bend * (mean_x * mean_x + skew * mean_x - spread)) AS coef_0"
            ),
            F.expr("max(slope - bend * (2 * mean_x + skew)) AS coef_1"),
            F.expr("max(bend) AS coef_2"),
            F.expr(
                "sqrt(sum(n * (scatter + pow(y - level - slope * linear - bend * square, 2))) / sum(n)) AS rmse"
            ),
            F.expr("count(*) AS n_ages"),
        )
        .filter("n_ages >= 3")
        .drop("n_ages")
    )
