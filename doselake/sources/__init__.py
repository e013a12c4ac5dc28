"""Readers for the landing tree and for the Parquet tables of a data folder."""
