"""civicflow: PySpark jobs for a complaint-ticket warehouse, its texts, documents and message log."""
