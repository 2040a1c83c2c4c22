"""Load monitoring: feed completeness, latency and warehouse reconciliation."""
