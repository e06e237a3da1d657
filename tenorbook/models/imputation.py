"""Imputation of missing or non-positive monthly payments on agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, exp, log, trim, upper, when

from tenorbook.models.training import fit_regressor, build_feature_columns
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.workspace import materialise

# Terms outside this range are data entry errors or "open-ended" placeholders, and do not predict the payment.
_PLAUSIBLE_TERM_DAYS = (28, 15 * 365)


def impute_monthly_payment(agreements: DataFrame, customers: DataFrame) -> DataFrame:
    """Predict a ``suggested_payment`` for every agreement, in its own currency, from those with valid payments.

    Asset type, currency, segment and term have multiplicative effects, so the regression target is the log payment.
    ``row_role`` is ``repair`` for rows that need imputation, ``holdout`` for valid rows whose id ends in 0
    (reserved for evaluation), and ``training`` otherwise.
    """
    payment = col("monthly_payment")
    term_days = datediff("end_date", "start_date")
    row_role = (
        when(payment.isNull() | (payment <= 0), "repair")
        .when(col("agreement_id").endswith("0"), "holdout")
        .otherwise("training")
    )
    log_years = when(term_days.between(*_PLAUSIBLE_TERM_DAYS), log(term_days / 365))
    categorical_features = {
        name: upper(trim(name)) for name in ("asset_type", "currency", "segment")
    }
    features = materialise(
        lookup_join(
            agreements,
            customers.select("customer_id", "segment"),
            ["customer_id"],
            "left",
        ).select(
            "agreement_id",
            row_role.alias("row_role"),
            payment,
            *build_feature_columns(
                {"log_years": log_years, "no_term": log_years.isNull()},
                categorical_features,
            ),
        )
    )
    model = fit_regressor(
        features.filter(col("row_role") == "training").withColumn("label", log(payment))
    )
    suggested_payment = exp("prediction").alias("suggested_payment")
    return model.transform(features).select(
        "agreement_id", "row_role", payment, suggested_payment
    )
