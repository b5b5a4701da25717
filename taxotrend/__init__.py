"""Daily roll-ups and anomaly detection for counts that are tagged with hierarchical codes."""

__version__ = "0.1.0"
