"""Document toxicity scoring with a small recurrent network applied to overlapping windows of words."""

from tallyloom.llm.toxicity.jobs import score_toxicity, train_toxicity

__all__ = ["score_toxicity", "train_toxicity"]
