"""SQL expression builders and small batch helpers. Nothing here triggers a Spark job."""
