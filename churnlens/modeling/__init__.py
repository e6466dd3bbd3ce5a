"""Model data, Spark ML pipelines, scoring, registry and explanations."""
