"""Writers for spreadsheets and stored tables. Existing output is never overwritten or deleted."""
