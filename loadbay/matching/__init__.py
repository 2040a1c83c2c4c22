"""Entity resolution for customer and product records across sources."""
