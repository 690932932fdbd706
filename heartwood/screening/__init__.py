"""Column definitions, validation rules and transformations for heart-screening records."""
