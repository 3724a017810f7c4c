"""Whole jobs (``jobs``) and the catalogue of named queries over a table folder (``folder_queries``)."""
