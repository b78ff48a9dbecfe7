"""DataFrame-to-DataFrame operators: alignment, samples, labels, features, evaluation."""
