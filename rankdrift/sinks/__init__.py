"""Output sinks: Parquet and database warehouses, and CSV and JSON exports."""
