"""Models trained on the fact table: expected counts, classifiers, clusters and topics."""
