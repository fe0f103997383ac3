"""The batch job and its stages: validate, clean, compute metrics, export and compare."""
