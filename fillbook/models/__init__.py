"""Models trained with MLlib, persisted as small tables and scored with column expressions."""
