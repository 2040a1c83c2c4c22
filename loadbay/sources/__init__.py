"""Source systems: table schemas, validation rules and mappings to the warehouse model."""
