"""Model training and batch scoring jobs.

Each job trains on data before ``train_before``, saves the model to ``output_dir`` and reloads it
to score the remaining data. Pass ``retrain=False`` to skip training and use the saved model.
"""

from datetime import datetime

DEFAULT_TRAIN_BEFORE = datetime(2026, 4, 13)
