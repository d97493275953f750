"""Writers: dated bronze snapshots, silver publishing policies and dataset
promotion."""
