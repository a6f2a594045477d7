"""Random forest training, tuning, scoring and explainability, plus the model registry used for serving."""
