"""Train/test splits, training and evaluation for repeat-buyer classifiers."""
