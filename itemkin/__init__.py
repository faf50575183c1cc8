"""itemkin: similar products from customer reviews, as PySpark jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
sinks), ``operators`` (ratings, similarity, ALS, components), ``plans`` (the
jobs) and ``streaming`` (continuous jobs). ``python -m itemkin`` runs the
main jobs from the command line.
"""
