"""Change detection for incremental loads, using watermarks, full comparison or change logs."""
