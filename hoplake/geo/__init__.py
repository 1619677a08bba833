"""Geospatial analytics built on the silver layer's typed coordinates."""
