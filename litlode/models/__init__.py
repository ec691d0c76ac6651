"""Models with distributed training and inference."""
