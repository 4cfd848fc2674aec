"""Training, evaluation and serving of MLlib delay and congestion models."""
