"""Queries over the extract and the report feed, as functions of DataFrames."""
