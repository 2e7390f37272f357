"""Statistical models. None is trained on the outcomes it is evaluated against."""
