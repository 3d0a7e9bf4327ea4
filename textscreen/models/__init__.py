"""Training, scoring and persistence of binary text classifiers."""
