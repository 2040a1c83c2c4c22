"""Maintain the partner's current listings from its catalogue change log."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.text import clean
from loadbay.increments.declared import SourceConfig, ReferenceTable, load_declared
from loadbay.increments.logs import BACKFILL_CUTOFFS
from loadbay.sources import partner
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import trial_warehouse

CURRENT_LISTINGS = Table(
    "partner_current_listings",
    {
        "sku": "string",
        "listing_id": "bigint",
        "title": "string",
        "brand": "string",
        "category": "string",
        "first_run": "int",
        "last_run": "int",
    },
    keys=("sku",),
)

QUARANTINE = quarantine_for(partner.LISTINGS, "partner_rejected_listing_exports")


def conform_listings(listings: DataFrame) -> DataFrame:
    """Clean listings and their category names, and map them to the warehouse schema."""
    column_mapping = {
        "sku": "article",
        "title": "title",
        "brand": "brand",
        "category": "name",
    }
    return listings.select(
        "listing_id", *(clean(src).alias(dst) for dst, src in column_mapping.items())
    )


# A relisting can arrive before the listing it replaces, so version by ID rather than arrival time.
PARTNER_LISTINGS = SourceConfig(
    log=partner.LISTINGS,
    references=[ReferenceTable(partner.CATEGORIES, on={"category_id": "category_id"})],
    rules=partner.listing_rules,
    mapping=conform_listings,
    target=CURRENT_LISTINGS,
    version=("listing_id",),
    quarantine=QUARANTINE,
)


def load_catalogue_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the latest listing per SKU, with its insert and last-update run IDs."""
    warehouse = trial_warehouse(spark)
    for until in BACKFILL_CUTOFFS:
        load_declared(PARTNER_LISTINGS, data_dir, warehouse, until)
    return warehouse.read(CURRENT_LISTINGS)
