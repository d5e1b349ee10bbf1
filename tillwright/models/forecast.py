"""Linear-trend revenue forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, try_divide, zeroifnull

from tillwright.functions.dates import month_index, month_index_label
from tillwright.functions.money import money_sum
from tillwright.storage.scratch import materialize


def forecast_city_revenue(sales: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Fit a least-squares line to each city's monthly revenue and extrapolate it.

    All cities use the same month range. A month without sales has zero revenue and does not
    contribute to the sums in the closed-form fit, so gaps do not need to be filled.
    """
    monthly_totals = sales.groupBy("city", month_index().alias("month")).agg(
        money_sum("revenue").alias("revenue")
    )
    history = materialize(monthly_totals, "months").dropna()
    first_month, last_month = history.agg(
        zeroifnull(F.min("month")), zeroifnull(F.max("month"))
    ).first()
    num_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12

    sum_of_products = F.sum(col("revenue") * (col("month") - mean_month))
    coefficients = history.groupBy("city").agg(
        (F.sum("revenue") / num_months).alias("level"),
        zeroifnull(try_divide(sum_of_products, lit(sum_of_squares))).alias("slope"),
    )
    future_month = explode(
        sequence(lit(last_month + 1), lit(last_month + months_ahead))
    )
    return coefficients.withColumn("month", future_month).select(
        "city",
        month_index_label("month").alias("forecast_month"),
        (col("level") + col("slope") * (col("month") - mean_month)).alias(
            "forecast_revenue"
        ),
    )
