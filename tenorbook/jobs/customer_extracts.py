"""Publish the three customer balance extracts together from named source tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tenorbook.operators.customers import (
    customer_balances,
    customer_lookup,
    customer_record_rows,
)
from tenorbook.sources.databases import Store
from tenorbook.sources.outputs import OutputFolder

BALANCES = "balances"
LOOKUP = "lookup"
BY_ID = "by_id"
EXTRACTS = (BALANCES, LOOKUP, BY_ID)


@dataclass(frozen=True)
class CustomerExtracts:
    """Extracts of id, name and balance for all accounts, one requested customer, and all known customers."""

    outputs: OutputFolder

    def replace(
        self,
        store: Store,
        customers_table: str,
        accounts_table: str,
        customer_id: str | None,
    ) -> None:
        """Overwrite all three extracts. ``customer_id`` is treated as a literal, and source tables are only read.

        An unknown table or column fails before any write. Accounts are read from the store once and the other
        extracts are derived from that snapshot, so all three are consistent even if the source changes. After an
        interruption, extracts from different runs are never served together.
        """
        customers = store.read(customers_table, ["customer_id"])
        accounts = store.read(
            accounts_table, ["customer_id", "customer_name", "balance"]
        )
        for name in EXTRACTS:
            self.outputs.refuse_as_source(name, customers)
            self.outputs.refuse_as_source(name, accounts)
        for name in EXTRACTS:
            self.outputs.mark_stale(name)
        self.outputs.replace(BALANCES, customer_balances(accounts))
        snapshot = self.outputs.read(BALANCES).toDF(*accounts.columns)
        self.outputs.replace(LOOKUP, customer_lookup(snapshot, customer_id))
        self.outputs.replace(BY_ID, customer_record_rows(customers, snapshot))

    def read(self) -> DataFrame:
        """Return the union of all three extracts, with each row labelled by ``extract_name``."""
        extracts = [
            self.outputs.read(name).select(lit(name).alias("extract_name"), "*")
            for name in EXTRACTS
        ]
        return reduce(DataFrame.union, extracts)
