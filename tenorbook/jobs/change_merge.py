"""Incrementally update stored agreements and their risk scores from change data capture (CDC) batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.dates import month_start, shift_month_start
from tenorbook.functions.numbers import AMOUNT_TYPE, null_to_zero, ratio
from tenorbook.functions.terms import customer_or_unknown, has_status
from tenorbook.operators.cleaning import drop_time_of_day, normalise_case, parse_dates
from tenorbook.sources.batch_tables import AppendTable, UpsertTable
from tenorbook.sources.book import AGREEMENT_COLUMNS, SCHEMAS
from tenorbook.sources.outputs import OutputFolder

_SCORE_INPUT_COLUMNS = ("customer_id", "monthly_payment", "status")
_SCORE_SUM_COLUMNS = ("total_exposure", "agreement_count", "row_count")


def iter_monthly_batches(changes: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(month start date, changes)`` for each calendar month of ``received_at``, oldest first."""
    received_at = col("received_at")
    months = changes.select(month_start(received_at.cast("date"))).distinct().collect()
    for (month,) in sorted(months):
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (month, shift_month_start(month, 1))
        )
        yield month.isoformat(), changes.filter(
            (received_at >= start) & (received_at < end)
        )


class AgreementTable:
    """Current state of the ledger, limited to ``columns``, with all merged changes applied.

    Each row tracks its latest change, and deletes are kept as tombstones. Batches can therefore be replayed, arrive
    out of order or be redelivered with extra changes: a stale change never overwrites or restores a row.
    With ``keeps_effects``, each row also stores its previous values; otherwise a merge reads no stored data columns.
    """

    def __init__(
        self,
        outputs: OutputFolder,
        name: str = "current_agreements",
        columns: Sequence[str] = AGREEMENT_COLUMNS[1:],
        keeps_effects: bool = False,
    ) -> None:
        ledger_schema = StructType.fromDDL(SCHEMAS["agreements"])
        fields = ", ".join(
            f"{column} {ledger_schema[column].dataType.simpleString()}"
            for column in columns
        )
        schema = f"agreement_id string, {fields}, last_change_id bigint, changed_at timestamp_ntz, is_deleted boolean"
        if keeps_effects:
            schema += f", replaced struct<{fields}>"
        self._table = UpsertTable(outputs, name, schema, ["agreement_id"])
        self._columns = columns
        self._keeps_effects = keeps_effects

    @property
    def applied_batches(self) -> list[str]:
        """The names of the batches merged so far."""
        return self._table.applied_batches

    def create(self, agreements: DataFrame) -> None:
        """Initialise the table from the ledger if it does not exist."""
        null_columns = {
            name: lit(None) for name in ("last_change_id", "changed_at", "replaced")
        }
        self._table.create(
            normalise_case(agreements).withColumns(
                {**null_columns, "is_deleted": lit(False)}
            )
        )

    def merge(self, batch: str, changes: DataFrame) -> None:
        """Upsert or delete each agreement whose latest change in the batch is newer than its stored row."""
        normalised = drop_time_of_day(parse_dates(normalise_case(changes)))
        # Structs compare field by field, so the maximum is the agreement's latest change.
        change = struct(
            "changed_at",
            col("change_id").alias("last_change_id"),
            "is_deleted",
            *self._columns,
        )
        incoming = normalised.select("agreement_id", change.alias("change"))

        def version_key(struct_name: str) -> Column:
            return struct(f"{struct_name}.changed_at", f"{struct_name}.last_change_id")

        def select_newer_rows(joined: DataFrame) -> DataFrame:
            # Rows that have never changed have null version fields, which sort before any change.
            newer = joined.filter(version_key("change") > version_key("stored"))
            replaced = when(
                ~col("stored.is_deleted"),
                struct(*[f"stored.{name}" for name in self._columns]),
            )
            extra_columns = [replaced.alias("replaced")] if self._keeps_effects else []
            return newer.select("agreement_id", "change.*", *extra_columns)

        read_columns = [
            "changed_at",
            "last_change_id",
            *(("is_deleted", *self._columns) if self._keeps_effects else ()),
        ]
        self._table.merge(
            batch,
            incoming,
            [F.max("change").alias("change")],
            read_columns,
            select_newer_rows,
        )

    def read(self) -> DataFrame:
        """Return one row per non-deleted agreement, with its ``last_change_id``, if any."""
        return (
            self._table.read()
            .filter(~col("is_deleted"))
            .select("agreement_id", *self._columns, "last_change_id")
        )

    def effects_of(self, batch: str) -> list[DataFrame]:
        """Return the rows added (``sign`` 1) and retracted (``sign`` -1) by each delivery of a merged batch."""
        added = when(~col("is_deleted"), struct(*self._columns))
        exploded = explode_rows(
            {"row": added, "sign": lit(1)}, {"row": col("replaced"), "sign": lit(-1)}
        )
        signed_dfs = [df.select(exploded) for df in self._table.deliveries(batch)]
        return [
            df.filter(isnotnull("row")).select("row.*", "sign") for df in signed_dfs
        ]


def _compute_score_deltas(signed_rows: DataFrame) -> DataFrame:
    """Compute each row's signed contribution to its customer's score."""
    sign = col("sign").cast("bigint")
    count_delta = when(
        has_status("active") & isnotnull("monthly_payment"), sign
    ).otherwise(0)
    exposure_delta = null_to_zero(col("monthly_payment") * count_delta).cast(
        AMOUNT_TYPE
    )
    return signed_rows.select(
        customer_or_unknown(), exposure_delta, count_delta, sign
    ).toDF("customer_id", *_SCORE_SUM_COLUMNS)


class RiskScoreTable:
    """Risk scores maintained incrementally from agreement changes.

    Scores are sums, so a batch adds the new values and subtracts the previous ones without re-aggregating the
    customer's other agreements. Each step reads the persisted output of the previous step, so an interrupted
    batch can be completed by applying it again.
    """

    _SCORES = "customer_id string, total_exposure decimal(22,2), agreement_count bigint"
    _BOOKKEEPING = "row_count bigint, total_exposure_change decimal(22,2), agreement_count_change bigint"

    def __init__(self, outputs: OutputFolder) -> None:
        self.agreements = AgreementTable(
            outputs, "scored_agreements", _SCORE_INPUT_COLUMNS, keeps_effects=True
        )
        self._scores = UpsertTable(
            outputs,
            "current_scores",
            f"{self._SCORES}, {self._BOOKKEEPING}",
            ["customer_id"],
        )
        self._log = AppendTable(
            outputs, "score_log", f"{self._SCORES}, exposure_change decimal(22,2)"
        )

    def create(self, agreements: DataFrame) -> None:
        """Initialise the agreement and score tables if they do not exist."""
        self.agreements.create(agreements)
        deltas = _compute_score_deltas(
            self.agreements.read().withColumn("sign", lit(1))
        )
        scores = deltas.groupBy("customer_id").agg(
            *[F.sum(name).alias(name) for name in _SCORE_SUM_COLUMNS]
        )
        self._scores.create(
            scores.withColumns(
                {f"{name}_change": lit(0) for name in _SCORE_SUM_COLUMNS}
            )
        )

    def apply(self, batch: str, changes: DataFrame) -> None:
        """Merge a batch and upsert the affected scores. For a redelivered batch, only new changes are applied."""
        self.agreements.merge(batch, changes)
        for delivery, signed_rows in enumerate(self.agreements.effects_of(batch)):
            self._scores.add(f"{batch}-{delivery}", _compute_score_deltas(signed_rows))

    def log_batch(self, batch: str) -> None:
        """Append the scores changed by an applied batch to the log. This is idempotent."""
        names = [
            name
            for name in self._scores.applied_batches
            if name.rpartition("-")[0] == batch
        ]
        if not names:
            raise LookupError(f"Batch {batch!r} has not been applied.")
        steps = [
            self._scores.rows_of_batch(name).withColumn("step", lit(step))
            for step, name in enumerate(names)
        ]
        net_changes = (
            reduce(DataFrame.union, steps)
            .groupBy("customer_id")
            .agg(
                *[
                    max_by(name, "step").alias(name)
                    for name in ("total_exposure", "agreement_count")
                ],
                F.sum("total_exposure_change").alias("exposure_change"),
                F.sum("agreement_count_change").alias("count_change"),
            )
        )
        self._log.append(
            batch, net_changes.filter("exposure_change <> 0 OR count_change <> 0")
        )

    def read(self) -> DataFrame:
        """Return the scores of all customers with an agreement, matching the output of ``risk_scores``."""
        avg_exposure = ratio("total_exposure", "agreement_count").alias("avg_exposure")
        scores = self._scores.read().filter(col("row_count") > 0)
        return scores.select(
            "customer_id", "total_exposure", "agreement_count", avg_exposure
        )

    def read_log(self) -> DataFrame:
        """Return each logged score with its ``exposure_change`` and ``batch``."""
        return self._log.read()
