"""DataFrame operators: ratings and dictionary building, similarity, ALS, graph components."""
