"""Generic DataFrame transformations. They take column names and contain no patient-specific logic."""
