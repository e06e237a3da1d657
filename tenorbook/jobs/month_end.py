"""Month-end close: write each agreement's balances and publish the totals only if they reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenorbook.operators.balances import (
    AccountingPeriod,
    is_reconciled,
    month_end_balances,
    aggregate_monthly_receipts,
    roll_forward,
)
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.workspace import materialise, materialise_and_count

BALANCES = "month_end_balances"
MONTHLY_TOTALS = "month_end_totals"


class ReconciliationError(RuntimeError):
    """Raised when billing and collections do not reconcile with the stored balances."""


def close_months(
    agreements: DataFrame,
    payments: DataFrame,
    period: AccountingPeriod,
    outputs: OutputFolder,
) -> DataFrame:
    """Overwrite the balances and monthly totals tables, and return the totals.

    Totals are validated against the persisted balances. If the job is interrupted or validation fails, the output
    folder serves no totals, including those from an earlier close.
    """
    receipts = materialise(aggregate_monthly_receipts(agreements, payments, period))
    outputs.mark_stale(MONTHLY_TOTALS)
    outputs.replace(BALANCES, month_end_balances(receipts))
    outputs.replace(
        MONTHLY_TOTALS,
        _validate_totals(
            roll_forward(agreements, receipts, outputs.read(BALANCES), period)
        ),
    )
    return outputs.read(MONTHLY_TOTALS)


def _validate_totals(totals: DataFrame) -> DataFrame:
    totals, mismatch_count = materialise_and_count(totals, ~is_reconciled())
    if mismatch_count:
        first = totals.filter(~is_reconciled()).orderBy("month_end", "currency").first()
        raise ReconciliationError(
            f"{mismatch_count} monthly totals do not reconcile. The first is {first.currency!r} on {first.month_end}: "
            f"its movements lead to {first.closing_balance}, its stored balances to {first.arrears - first.prepaid}."
        )
    return totals
