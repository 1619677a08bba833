"""Data marts for BI tools, built on top of or alongside the gold layer."""
