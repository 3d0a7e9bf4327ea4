"""Constants shared by data preparation, training, evaluation and prediction."""

SEED = 42

LEGIT = 0
SCAM = 1
LABELS = (LEGIT, SCAM)
LABEL_NAMES = ("legit", "scam")
CATEGORIES = ("sms", "email", "url")
SPLITS = ("train", "val", "test")

# Corpus preparation. Lengths are in code points.
CLASS_CAP = 2000
MAX_EMAIL_LENGTH = 512
MIN_TEXT_LENGTH = 6

# The maximum sequence length is 256 token IDs, including the start and end tokens.
MAX_IDS = 256
MAX_TOKENS = MAX_IDS - 2

# Training.
EPOCHS = 4
EARLY_STOPPING_PATIENCE = 2
WEIGHT_DECAY = 0.01
TRAIN_BATCH_SIZE = 16
SCORE_BATCH_SIZE = 32
