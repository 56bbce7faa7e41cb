"""Table-specific rule sets, and the validation and cleaning pipelines built from them."""
