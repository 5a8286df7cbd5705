"""Predict a line's collection from its terms using multinomial naive Bayes.

The model is a DataFrame with one row per term, so the vocabulary need not fit on one machine.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.paths import first_folder
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.layout import DEFAULT_LAYOUT, StoreLayout
from lexmill.operators.tokens import explode_terms
from lexmill.plans.joins import lookup_join
from lexmill.plans.scratch import materialize
from lexmill.plans.sizes import collect_distinct_values

# Log counts are summed as fixed-point integers, so summation order cannot affect predictions.
_FIXED_POINT_SCALE = 2**30


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model. Each list and each term's `evidence` has one entry per label."""

    labels: list[str]
    log_priors: list[float]
    log_sizes: list[float]
    terms: DataFrame
    rules: TermRules

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, rules: TermRules = DEFAULT_RULES
    ) -> "NaiveBayes":
        """Fit the model on the `text` column of labelled rows, using Laplace (add-one) smoothing."""
        counts = materialize(
            train_df.select(label_col, F.posexplode(rules.terms("text")))
            .toDF("label", "pos", "term")
            .groupBy("label", "term")
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col("pos") == 0).alias("n_examples"),
            )
        )
        labels = collect_distinct_values(counts, "label")

        def sum_by_label(col_name: str) -> list:
            return [
                F.sum(F.when(F.col("label") == x, F.col(col_name)).otherwise(0))
                for x in labels
            ]

        vocab_size, token_counts, n_examples = counts.agg(
            F.count_distinct("term"),
            F.array(*sum_by_label("n")),
            F.array(*sum_by_label("n_examples")),
        ).first()
        log_counts = F.array(
            *(F.log1p(n) * _FIXED_POINT_SCALE for n in sum_by_label("n"))
        )
        terms = counts.groupBy("term").agg(
            log_counts.cast("array<bigint>").alias("evidence"), F.sum("n").alias("n")
        )
        return cls(
            labels,
            [math.log(n / sum(n_examples)) for n in n_examples],
            [math.log(n_tokens + vocab_size) for n_tokens in token_counts],
            materialize(terms),
            rules,
        )

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the identifying `keys` and `predicted` label for each row with a term in `text`.

        Out-of-vocabulary terms do not affect the scores. An empty model predicts null.
        """
        terms = explode_terms(df.select(*keys, "text"), rules=self.rules)
        scores = F.array(
            *(
                log_prior
                + F.coalesce(F.sum(F.col("evidence")[index]), F.lit(0))
                / _FIXED_POINT_SCALE
                - F.count("evidence") * log_size
                for index, (log_prior, log_size) in enumerate(
                    zip(self.log_priors, self.log_sizes)
                )
            )
        ).cast("array<double>")
        best_position = F.array_position("scores", F.array_max("scores")).cast("int")
        predicted = F.element_at(
            F.lit(self.labels).cast("array<string>"), best_position
        )
        return (
            lookup_join(terms, self.terms, "term", "left", load="n")
            .groupBy(*keys)
            .agg(scores.alias("scores"))
            .select(*keys, predicted.alias("predicted"))
        )


def label_lines(
    lines: DataFrame,
    members: DataFrame,
    hold_out_every: int = 5,
    rules: TermRules = DEFAULT_RULES,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Train on lines from the collections in `members` and predict labels for the remaining lines.

    Predictions cover lines outside those collections and a holdout set whose `line_no` is a
    multiple of `hold_out_every`. Holdout rows keep their true `collection` for measuring accuracy.
    """
    collection = F.col("collection")
    collections_df = members.select(collection, collection.alias("folder")).distinct()
    lines_with_folder = lines.withColumn(
        "folder", first_folder(F.col("path"), layout.corpus)
    )
    joined_df = lookup_join(lines_with_folder, collections_df, "folder", "left")
    is_train = collection.isNotNull() & (F.col("line_no") % hold_out_every != 0)
    model = NaiveBayes.fit(joined_df.filter(is_train), "collection", rules)
    return model.predict(joined_df.filter(~is_train), ["path", "line_no", "collection"])
