"""Catalog tables on shared storage, with idempotent writes that are safe to retry after a failure."""
