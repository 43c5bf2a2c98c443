"""Datasets and reports derived from the source records. These plans do not write output tables."""
