"""Data quality: validation of untyped input, key checks, and audits of dropped or miscounted warehouse rows."""
