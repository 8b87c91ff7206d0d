"""Fire occurrence and burned area models: encoding, training, scoring, metrics, explainability."""
