"""Writers for Parquet, CSV and Feather output."""
