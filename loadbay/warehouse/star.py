"""Write one source system's rows to the star schema. Other sources' rows are never changed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from loadbay.functions.keys import UNKNOWN_KEY, member_key
from loadbay.operators.groups import top_n_per_group, latest_per_key
from loadbay.operators.member_keys import with_member_key
from loadbay.tables import Table, literal_table
from loadbay.warehouse.merge import (
    UpsertResult,
    apply_changes,
    is_different,
    upsert_versions,
    with_stored,
)
from loadbay.warehouse.model import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    SURVIVORS,
    UNKNOWN_MEMBER,
    UNKNOWN_SOURCE,
    Dimension,
    partitions_of,
)
from loadbay.warehouse.partitions import WHOLE_TABLE, Partitions
from loadbay.warehouse.store import Load


def build_surrogate_key_lookup(
    load: Load,
    dimension: Dimension,
    partitions: Partitions = WHOLE_TABLE,
    merged: bool = True,
) -> DataFrame:
    """Return one surrogate key per source and business key, even if the dimension has duplicates.

    If ``merged`` is true, a merged account resolves to the surviving account's key.
    """
    columns = [*dimension.keys, dimension.surrogate_key]
    keys_df = load.read(dimension, partitions).select(
        *columns, lit(True).alias("is_own")
    )
    if merged and dimension is CUSTOMERS and load.exists(SURVIVORS):
        keys_df = keys_df.union(
            load.read(SURVIVORS, partitions).select(*columns, lit(False))
        )
    return top_n_per_group(
        keys_df, dimension.keys, ["is_own", dimension.surrogate_key]
    ).drop("is_own")


def add_unknown_member(load: Load, dimension: Dimension) -> None:
    """Add the unknown member, which unmatched facts reference, if the dimension lacks it."""
    stored_df = load.read(dimension, partitions_of(UNKNOWN_SOURCE))
    if stored_df.filter(col(dimension.surrogate_key) == UNKNOWN_KEY).isEmpty():
        values = [UNKNOWN_MEMBER.get(name) for name in dimension.columns]
        unknown_df = literal_table(load.spark, dimension.columns, [values])
        retained_df = stored_df.filter(
            col(dimension.business_key) != UNKNOWN_MEMBER[dimension.business_key]
        )
        load.replace(
            dimension, unknown_df, partitions_of(UNKNOWN_SOURCE), kept=retained_df
        )


@dataclass(frozen=True)
class SourceStarWriter:
    """Writes one source system's dimension members and facts within a load.

    Input rows use the warehouse's column names and types, without source_system or surrogate
    keys; both are added here.
    """

    load: Load
    source_system: str

    def read(self, table: Table) -> DataFrame:
        """Read this source's rows from a dimension or fact table."""
        return self.load.read(table, partitions_of(self.source_system))

    def replace_members(self, dimension: Dimension, members_df: DataFrame) -> None:
        """Overwrite this source's dimension members and ensure the unknown member exists."""
        keyed_df = self._as_members(dimension, members_df)
        self.load.replace(dimension, keyed_df, partitions_of(self.source_system))
        add_unknown_member(self.load, dimension)

    def upsert_members(
        self,
        dimension: Dimension,
        members_df: DataFrame,
        compare_columns: Sequence[str],
    ) -> UpsertResult:
        """Upsert the members that are new or differ in any of ``compare_columns``.

        Updated members keep their surrogate keys. Members missing from the input are retained
        because facts may reference them.
        """
        key = dimension.surrogate_key
        new_key = member_key(self.source_system, dimension.business_key)
        changes_df = (
            self.with_stored(dimension, members_df, [key, *compare_columns])
            .filter(is_different(*compare_columns))
            .withColumn(key, coalesce(f"stored.{key}", new_key))
        )
        return apply_changes(self.load, dimension, changes_df)

    def upsert_versions(
        self, table: Table, df: DataFrame, version: Sequence[str]
    ) -> UpsertResult:
        """Upsert the latest ``version`` of each member or fact, ignoring older versions.

        If a dimension does not store the version columns, later runs overwrite earlier runs' rows.
        """
        if isinstance(table, Dimension):
            add_unknown_member(self.load, table)
            if not set(version) <= set(table.columns):
                compare_columns = sorted(
                    table.columns.keys() - {*table.keys, table.surrogate_key}
                )
                latest_df = latest_per_key(df, [table.business_key], version)
                return self.upsert_members(table, latest_df, compare_columns)
            keyed_df = self._as_members(table, df)
        else:
            keyed_df = self._tagged(self.with_keys(df))
        source_partitions = partitions_of(self.source_system)
        return upsert_versions(
            self.load, table, keyed_df, version, partitions=source_partitions
        )

    def replace_facts(self, orders_df: DataFrame) -> None:
        """Overwrite this source's facts. Expects one row per order_id from :meth:`with_keys`."""
        self.load.replace(
            FACTS, self._tagged(orders_df), partitions_of(self.source_system)
        )

    def with_stored(
        self,
        table: Table,
        df: DataFrame,
        columns: Sequence[str],
        ids_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join incoming rows to this source's stored rows, as the first step of an upsert."""
        partitions = partitions_of(self.source_system)
        return with_stored(
            self.load, table, self._tagged(df), columns, partitions, ids_from
        )

    def with_key(
        self, df: DataFrame, dimension: Dimension, ids_from: DataFrame | None = None
    ) -> DataFrame:
        """Look up each row's surrogate key in the dimension, defaulting to '-1' if unmatched.

        See :func:`with_member_key` for ``ids_from``.
        """
        lookup_df = build_surrogate_key_lookup(
            self.load, dimension, partitions_of(self.source_system)
        )
        return with_member_key(
            df, lookup_df.drop("source_system"), self.source_system, ids_from
        )

    def with_keys(
        self, orders_df: DataFrame, ids_from: DataFrame | None = None
    ) -> DataFrame:
        """Look up customer_key by customer_id and product_key by sku."""
        ids_from = orders_df if ids_from is None else ids_from
        return self.with_key(
            self.with_key(orders_df, CUSTOMERS, ids_from), PRODUCTS, ids_from
        )

    def _as_members(self, dimension: Dimension, df: DataFrame) -> DataFrame:
        key = member_key(self.source_system, dimension.business_key)
        return self._tagged(df).withColumn(dimension.surrogate_key, key)

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("source_system", lit(self.source_system))
