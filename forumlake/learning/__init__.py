"""Models trained on forum data with MLlib and DataFrame aggregations."""
