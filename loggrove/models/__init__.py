"""Models on top of parsed logs: classifiers, anomaly scores, sequence prediction, clustering."""
