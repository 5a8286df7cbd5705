"""Train a toxicity classifier with weak supervision (Ratner et al., 2017).

1. Lexicon and regex voters (labeling functions) vote on every document. If labels are provided,
   an additional lexicon is mined from them.
2. A label model estimates the voters' accuracies and correlations from the votes.
3. A linear classifier is trained on the label model's posteriors and is the only model used for
   scoring. It also generalizes to words that co-occur with those the voters match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.batches import sanitize_text, with_arrow_columns
from lexmill.llm.label_model import LabelModel, VoteCounts, fit_label_model
from lexmill.llm.selections import mean_labels
from lexmill.llm.stems import StemClassifier, fit_stem_classifier
from lexmill.llm.voters import DEFAULT_VOTERS, LexiconVoter, Voter, compute_vote_masks
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import materialize, short_lived_scratch

# Bounds the number of distinct vote patterns, which are collected to the driver.
MAX_VOTERS = 20

_MINED_VOTER_THRESHOLDS = {
    "mined_trace": 0.4,
    "mined_repeated": 1.0,
    "mined_dense": 2.0,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with the voters, vote counts and label model used to train it."""

    voters: tuple[Voter, ...]
    tally: VoteCounts
    label_model: LabelModel
    classifier: StemClassifier

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `score` column with the toxicity probability. Null or empty text scores lowest."""
        return self.classifier.score(docs, text_col)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_documents: int = 12_000,
) -> ToxicityModel:
    """Fit on documents (`doc_id`, `text`) and optional labels (`doc_id`, `label`; 1 is toxic).

    Votes are counted over all documents. The mined lexicon and the classifier are each fitted on a
    random sample of at most `max_documents`. Null labels are treated as unknown, and labels with
    the same ID are averaged. Documents with a null ID count toward the votes but are not sampled.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(None).alias("label")).limit(0)
    else:
        voters = (
            *voters,
            *_build_mined_voters(fit_stem_classifier(docs, labels, max_documents)),
        )
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"Expected at most {MAX_VOTERS} voters, the mined ones included"
        )

    def apply_voters(texts: pa.Array) -> dict:
        return {"votes": compute_vote_masks(voters, texts)}

    with short_lived_scratch(docs.sparkSession):
        votes_df = with_arrow_columns(
            docs.select("doc_id", "text"),
            sanitize_text("text"),
            apply_voters,
            "votes long",
        )
        votes_df = materialize(
            skew_join(votes_df.drop("text"), mean_labels(labels), "doc_id", "left")
        )
        masks, vote_counts = _count_votes(votes_df, len(voters))
        label_model = fit_label_model(
            vote_counts, np.array([voter.leaning for voter in voters])
        )
        posteriors = pa.table(
            {"votes": masks, "posterior": label_model.posterior(vote_counts.votes)}
        )
        soft_labels = votes_df.join(
            F.broadcast(docs.sparkSession.createDataFrame(posteriors)), "votes"
        )
        soft_labels = soft_labels.select(
            "doc_id", F.coalesce("label", "posterior").alias("label")
        )
        classifier = fit_stem_classifier(docs, soft_labels, max_documents)
    return ToxicityModel(tuple(voters), vote_counts, label_model, classifier)


def _build_mined_voters(classifier: StemClassifier) -> list[LexiconVoter]:
    entries = [
        stem.rstrip() if stem.endswith(" ") else f"{stem}*"
        for stem in classifier.decisive()
    ]
    return [
        LexiconVoter(name, entries, above=threshold)
        for name, threshold in _MINED_VOTER_THRESHOLDS.items()
    ]


def _count_votes(votes_df: DataFrame, n_voters: int) -> tuple[np.ndarray, VoteCounts]:
    """Return the distinct `votes` bitmasks and their counts, in matching order."""
    label = F.col("label")
    counts = votes_df.groupBy("votes").agg(
        F.count_if(label.isNull()),
        *(F.coalesce(F.sum(x), F.lit(0)) for x in (1 - label, label)),
    )
    masks, unlabelled, *labelled = (
        c.to_numpy() for c in counts.toArrow().sort_by("votes").columns
    )
    votes = (masks[:, None] >> np.arange(n_voters) & 1).astype(bool)
    return masks, VoteCounts(votes, unlabelled, np.stack(labelled))
