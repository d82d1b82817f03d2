"""Raw data sources: typed tables, landed JSON documents, a JSON data lake and per-key requests."""
