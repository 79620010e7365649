"""Jobs that learn from past behaviour: forecasts, classifiers, segments and anomaly scores."""
