"""Spark jobs that prepare residue-pair contact records and train classifiers on them."""
