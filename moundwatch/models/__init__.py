"""Training data preparation, classifier training, model persistence and scoring."""
