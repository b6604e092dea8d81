"""Travel-time regression models: serialization, distributed training and scoring."""
