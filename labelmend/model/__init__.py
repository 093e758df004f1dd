"""The text classifier: its weights, distributed training and scoring."""
