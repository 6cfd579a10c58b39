"""ROC AUC and threshold selection for binary classification scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, safe_divide, total
from quarterlight.operators.ordering import running_sums


@dataclass(frozen=True)
class ScoreHistogram:
    """Label counts per distinct ``score``, with true and false positives at that threshold."""

    steps: DataFrame

    @classmethod
    def of(cls, df: DataFrame, label_col: str, score: Column) -> "ScoreHistogram":
        """Build a histogram from rows with a non-null score and a 0/1 label."""
        counts = (
            df.filter(F.col(label_col).isin(0, 1) & score.isNotNull())
            .groupBy(score.alias("score"))
            .agg(F.count_if(F.col(label_col) == 1), F.count_if(F.col(label_col) == 0))
            .toDF("score", "positives", "negatives")
        )
        cumulative_cols = {
            "hits": F.col("positives"),
            "false_alarms": F.col("negatives"),
        }
        return cls(running_sums(counts, [], [-F.col("score")], **cumulative_cols))

    def from_score(self, min_score: float) -> "ScoreHistogram":
        """Filter the histogram to scores of at least ``min_score``."""
        return ScoreHistogram(self.steps.filter(F.col("score") >= min_score))

    def area_under_curve(self) -> float | None:
        """Return the ROC AUC, giving half credit to tied positive-negative pairs."""
        positives_above = F.col("hits") - F.col("positives") / 2
        pair_count = as_double(F.sum("positives")) * F.sum("negatives")
        return self.steps.agg(
            safe_divide(F.sum(positives_above * F.col("negatives")), pair_count)
        ).first()[0]

    def best_cut(self) -> float | None:
        """Return the threshold that maximizes Youden's index, preferring the highest on ties."""
        positives, negatives = self.steps.agg(
            total("positives"), total("negatives")
        ).first()
        if not (positives and negatives):
            return None
        scaled_youden = (
            as_double("hits") * negatives - as_double("false_alarms") * positives
        )
        return self.steps.agg(F.max(F.struct(scaled_youden, "score"))["score"]).first()[
            0
        ]
