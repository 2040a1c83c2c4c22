"""Registry of all warehouse tables written by the jobs, keyed by table name."""

from loadbay.modelling import history, keys, milestones, snapshots
from loadbay.monitoring import active_buyers
from loadbay.plans import (
    app_orders,
    monthly_totals,
    order_stage,
    outlet_receipts,
    partial_updates,
    partner_buyers,
    partner_listings,
    partner_orders,
    partner_run,
    quality_gate,
    shop_deletes,
    shop_run,
    wholesale_lines,
)
from loadbay.repairs import rejects
from loadbay.staging import order_feed
from loadbay.streaming import facts, guarded_files, landing, totals, validation
from loadbay.warehouse import model

STORED_TABLES = {
    table.name: table
    for table in (
        model.CUSTOMERS,
        model.PRODUCTS,
        model.FACTS,
        model.SURVIVORS,
        monthly_totals.MONTHLY_TOTALS,
        monthly_totals.REFRESHED_TOTALS,
        shop_run.CUSTOMER_TOTALS,
        shop_deletes.ORDER_ARCHIVE,
        shop_deletes.CUSTOMER_ARCHIVE,
        shop_deletes.RETIRED_CUSTOMERS,
        shop_deletes.HELD_DELETES,
        partner_run.BUYER_QUARANTINE,
        partner_run.LISTING_QUARANTINE,
        partner_run.PENDING_ORDERS,
        order_feed.ACCEPTED,
        order_feed.REJECTED,
        order_stage.ORDER_STAGE,
        partner_orders.CURRENT_ORDERS,
        partner_orders.QUARANTINE,
        rejects.REPAIR_OUTCOMES,
        quality_gate.GATED_ORDERS,
        quality_gate.QUARANTINE,
        quality_gate.HELD_CHANGES,
        quality_gate.DELIVERIES,
        quality_gate.DECISIONS,
        quality_gate.QUANTITY_RANGE,
        milestones.ORDER_MILESTONES,
        snapshots.END_OF_DAY_STATES,
        snapshots.DAILY_MOVEMENTS,
        snapshots.DAILY_SNAPSHOT,
        wholesale_lines.CURRENT_LINES,
        wholesale_lines.QUARANTINE,
        partner_listings.CURRENT_LISTINGS,
        partner_listings.QUARANTINE,
        partner_buyers.BUYER_JOURNAL,
        partner_buyers.CURRENT_BUYERS,
        partial_updates.BUYER_PROFILES,
        history.BUYER_HISTORY,
        history.HISTORY_CHANGES,
        keys.SURROGATE_KEY_MAP,
        active_buyers.BUYER_SKETCHES,
        outlet_receipts.RECEIPTS,
        outlet_receipts.LOADED_FILES,
        outlet_receipts.QUARANTINE,
        guarded_files.GUARDED_RECEIPTS,
        guarded_files.SEEN_FILES,
        guarded_files.QUARANTINE,
        app_orders.ORDER_LINES,
        app_orders.QUARANTINE,
        landing.RAW_ORDERS,
        landing.STORED_MESSAGES,
        validation.ACCEPTED,
        validation.QUARANTINE,
        validation.DAILY_VERDICTS,
        facts.KNOWN_BUYERS,
        facts.PARTNER_FACTS,
        totals.COUNTED_ORDERS,
        totals.BUYER_TOTALS,
    )
}
