"""Settings shared by the built-in queries and the corpus pipeline."""

# Predicate for the 20% holdout set, whose labels are excluded from training so they can be used for evaluation.
HELD_OUT = "(crc32(string(doc_id)) % 5 = 0)"

# Minimum accepted quality score. Favours recall: dropping a good document is considered worse than keeping a bad one.
MIN_QUALITY_SCORE = 0.3

# Source weights cycle through 3, 1, 2, with a budget of 1.5x the corpus size. Each document is sampled at most twice.
MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
