"""Classification metrics computed for many runs at once.

A scored table has `target`, `prediction` and `class_scores` (an array with one score per class),
plus the non-null `run_keys` columns that identify a run. A null score means the run's model lacks
that class. Undefined metrics are null. The exact AUC and the ROC curve scan their input more than
once, so it should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import all_of, alias_columns
from featurelab.functions.numeric import is_finite, round_half_even
from featurelab.functions.scores import argmax_class
from featurelab.operators.ordered import SumSpec, running_totals
from featurelab.operators.skew import sample_for_skew_detection
from featurelab.operators.slices import (
    SLICE,
    RangeSlicer,
    repartition_slices,
    fit_slicers,
    is_boundary_slice,
)
from featurelab.operators.splitting import SPLIT_COL, TEST, TRAIN
from featurelab.schemas import CLASSES, LABEL_COL
from featurelab.sources.workspace import stage

METRIC_NAMES = ("accuracy", "f1_macro", "auc_ovr", "train_loss")
LOGGED_DECIMAL_PLACES = 4

_COUNT_COLS = ("n_positive", "n_negative", "tp", "fp")


def keep_valid_scores(df: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Keep rows with a known target and one finite score per class, and add `prediction`."""
    scores = [F.get("class_scores", index) for index in range(len(classes))]
    is_valid = (
        F.col(LABEL_COL).isin(*classes)
        & (F.size("class_scores") == len(classes))
        & all_of(map(is_finite, scores))
    )
    return df.filter(is_valid).withColumn("prediction", argmax_class(scores, classes))


def train_loss(scored: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Compute `n_train` and the mean squared error between predicted and true class ids per run."""
    error = (F.col("prediction") - F.col(LABEL_COL)).cast("double")
    return scored.groupBy(*run_keys).agg(
        F.count("*").alias("n_train"), F.avg(error * error).alias("train_loss")
    )


def class_metrics(
    scored: DataFrame, run_keys: Sequence[str], classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and exact AUC per run and class.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half.
    """
    keys = [*run_keys, "class_id"]
    sample = sample_for_skew_detection(scored)
    if sample is not None:
        sample = _explode_one_vs_rest(sample, run_keys, classes)
    [slicer] = fit_slicers(sample, F.col("score"), keys)
    exploded = _explode_one_vs_rest(scored, run_keys, classes)
    counts = (
        _count_wins_by_slice(exploded, slicer)
        if slicer
        else _count_wins(exploded, keys)
    )
    tp = F.col("tp")
    fp = F.col("fp")
    n_positive = F.col("n_positive")
    return counts.select(
        *keys,
        tp,
        fp,
        (n_positive - tp).alias("fn"),
        F.try_divide(tp, tp + fp).alias("class_precision"),
        F.try_divide(tp, n_positive).alias("class_recall"),
        _f1().alias("f1"),
        F.when(F.col("score").isNotNull(), _auc()).alias("auc"),
        F.col("score").isNotNull().alias("is_scored"),
    )


def holdout_metrics(
    scored: DataFrame, run_keys: Sequence[str], classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Compute `n_test`, accuracy, macro F1 and AUC per run, sharing the same shuffles."""
    n_rows = F.sum(F.col("tp") + F.col("fn"))
    all_aucs_defined = F.count("auc") == F.count_if("is_scored")
    metrics = {
        "n_test": n_rows,
        "accuracy": F.try_divide(F.sum("tp"), n_rows),
        "f1_macro": F.avg("f1"),
        "auc_ovr": F.when(all_aucs_defined, F.avg("auc")),
    }
    return (
        class_metrics(scored, run_keys, classes)
        .groupBy(*run_keys)
        .agg(*alias_columns(metrics))
    )


def evaluate(
    scored: DataFrame, run_keys: Sequence[str], classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Compute train and test row counts, test metrics and training loss per run."""
    test_metrics = holdout_metrics(
        scored.filter(F.col(SPLIT_COL) == TEST), run_keys, classes
    )
    # Rows in any other split do not affect the metrics, but their run still appears in the output.
    loss_by_split = train_loss(
        scored.filter(F.col(SPLIT_COL) != TEST), [*run_keys, SPLIT_COL]
    )
    is_train = F.col(SPLIT_COL) == TRAIN
    aggregates = {
        name: F.max(F.when(is_train, F.col(name))) for name in ("n_train", "train_loss")
    }
    train_metrics = loss_by_split.groupBy(*run_keys).agg(*alias_columns(aggregates))
    joined = train_metrics.join(test_metrics, list(run_keys), "full").fillna(
        0, ["n_train", "n_test"]
    )
    return joined.select(*run_keys, "n_train", "n_test", *METRIC_NAMES)


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round metric columns to the four decimal places used for logging and the quality gate."""
    metric_cols = [name for name in METRIC_NAMES if name in metrics.columns]
    return metrics.withColumns(
        {
            name: round_half_even(F.col(name), LOGGED_DECIMAL_PLACES)
            for name in metric_cols
        }
    )


def roc_points(
    scored: DataFrame, run_keys: Sequence[str], classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Compute ROC points per run and class, using each distinct score as an inclusive threshold."""
    keys = [*run_keys, "class_id"]
    counts = _aggregate_counts(
        _explode_one_vs_rest(scored, run_keys, classes), [*keys, "score"]
    ).drop("tp", "fp")
    spec = SumSpec(keys, {"tp": F.col("n_positive"), "fp": F.col("n_negative")})
    return running_totals(stage(counts), -F.col("score"), spec).select(
        *keys,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def binned_auc(
    scored: DataFrame,
    run_keys: Sequence[str],
    classes: Sequence[int] = CLASSES,
    n_bins: int = 1024,
) -> DataFrame:
    """Approximate the AUC per run and class from a histogram of scores in [0, 1].

    The only error is that pairs within one bin, less than `1 / n_bins` apart, count as ties.
    """
    keys = [*run_keys, "class_id"]
    exploded = _explode_one_vs_rest(scored, run_keys, classes)
    bins = _aggregate_counts(
        exploded.withColumn("score", F.floor(F.col("score") * n_bins)), [*keys, "score"]
    )
    return _merge_in_order(bins.withColumn("wins", _tied_wins()), keys).select(
        *keys, "n_positive", "n_negative", _auc().alias("approx_auc")
    )


def _explode_one_vs_rest(
    scored: DataFrame, run_keys: Sequence[str], classes: Sequence[int]
) -> DataFrame:
    """Explode each scored row into one row per class, with that class's `score`."""
    entries = [
        F.struct(
            F.lit(label).alias("class_id"), F.get("class_scores", index).alias("score")
        )
        for index, label in enumerate(classes)
    ]
    return scored.select(
        *run_keys, LABEL_COL, "prediction", F.inline(F.array(*entries))
    )


def _aggregate_counts(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    positive = F.col(LABEL_COL) == F.col("class_id")
    predicted = F.col("prediction") == F.col("class_id")
    conditions = (positive, ~positive, predicted & positive, predicted & ~positive)
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLS, conditions)
    ]
    return df.groupBy(*keys).agg(*counts, *extra_aggs)


def _tied_wins() -> Column:
    """Return `wins` for rows with the same score: each positive-negative pair counts as half."""
    return F.col("n_positive") * 0.5 * F.col("n_negative")


def _count_wins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, minimum score and `wins`, the Mann-Whitney U statistic from average ranks."""
    window = Window.partitionBy(*keys).orderBy("score")
    ranked = df.withColumn(
        "rank", (F.rank().over(window) + F.count("*").over(window)) / 2
    )
    rank_sum = F.sum(
        F.when(F.col(LABEL_COL) == F.col("class_id"), F.col("rank")).otherwise(0)
    )
    counts = _aggregate_counts(
        ranked, keys, F.min("score").alias("score"), rank_sum.alias("rank_sum")
    )
    min_rank_sum = F.col("n_positive") * 0.5 * (F.col("n_positive") + 1)
    return counts.withColumn("wins", F.col("rank_sum") - min_rank_sum)


def _count_wins_by_slice(df: DataFrame, slicer: RangeSlicer) -> DataFrame:
    """Compute `_count_wins` for large runs by counting within each slice, then across slices."""
    partials = _count_wins(
        *repartition_slices(slicer.assign(df), slicer.keys, split_ties=True)
    )
    slice_counts = _sum_partial_counts(partials, [*slicer.keys, SLICE])
    wins = F.when(is_boundary_slice(), _tied_wins()).otherwise(F.col("wins"))
    return _merge_in_order(slice_counts.withColumn("wins", wins), slicer.keys)


def _sum_partial_counts(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in (*_COUNT_COLS, "wins")]
    return partials.groupBy(*keys).agg(F.min("score").alias("score"), *sums)


def _merge_in_order(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge counts of disjoint score ranges; positives outrank all negatives in lower ranges."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.zeroifnull(F.sum("n_negative").over(window)).cast("double")
    return _sum_partial_counts(
        partials.withColumn(
            "wins", F.col("wins") + F.col("n_positive") * negatives_below
        ),
        keys,
    )


def _auc() -> Column:
    return F.try_divide(
        "wins", F.col("n_positive").cast("double") * F.col("n_negative")
    )


def _f1() -> Column:
    return F.try_divide(
        2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("n_positive")
    )
