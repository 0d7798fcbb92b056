"""Lightweight models that impute missing catalogue values, each evaluated on a held-out test set."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.text import null_string
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.staging import stage_frame, stage_with_metrics

HELD_OUT_ONE_IN = 5

_NUM_FEATURES = 1 << 15
_SMOOTHING = 0.1


def assign_split(id_column: str, label: Column) -> Column:
    """Assign 'train', 'test' or 'unlabelled'. The split is by id, so it is stable across runs."""
    is_held_out = F.col(id_column) % HELD_OUT_ONE_IN == 0
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _fit_and_score(train_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit naive Bayes, which needs one aggregation over the training rows, and score ``examples``."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(hashing_tf.transform(train_df))
    return model.transform(hashing_tf.transform(examples))


def classify(examples: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to rows with ``split``, ``known_type``, ``tokens``.

    Uses naive Bayes with counts stored in a DataFrame, so it scales to any number of labels and
    tokens. A row's candidates are the majority label and every label that shares a token with it.
    Identical token lists are scored once. Both columns are null if there are no training rows.
    """
    train_df = examples.filter("split = 'train'").selectExpr(
        "known_type AS label", "tokens"
    )
    label_stats, metrics = stage_with_metrics(
        train_df.groupBy("label").agg(
            F.count("*").alias("rows"), F.sum(F.size("tokens")).alias("total")
        ),
        commonest=F.expr("max(struct(rows, label)).label"),
    )
    if metrics["commonest"] is None:
        return examples.withColumns(
            {"predicted_type": null_string(), "confidence": F.lit(None).cast("double")}
        )
    label_tokens = train_df.selectExpr("label", "explode(tokens) AS token")
    token_counts = stage_frame(label_tokens.groupBy("label", "token").count())
    vocab_size = token_counts.select("token").distinct().count() + 1

    keyed_df = examples.withColumn("bag", F.md5(F.to_json("tokens")))
    bags = stage_frame(
        keyed_df.selectExpr("bag", "tokens", "size(tokens) AS length").distinct()
    )
    matches = bags.selectExpr("bag", "length", "explode(tokens) AS token").join(
        token_counts, "token"
    )
    fallbacks = bags.select("bag", "length", F.lit(metrics["commonest"]), F.lit(0))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    evidence = F.sum(F.log1p(F.col("count") / _SMOOTHING).cast("decimal(18, 12)"))
    unseen_log_prob = f"ln({_SMOOTHING}d / (total + {_SMOOTHING * vocab_size}d))"
    scores = (
        matches.select("bag", "length", "label", "count")
        .union(fallbacks)
        .groupBy("bag", "length", "label")
        .agg(evidence.alias("evidence"))
        .join(label_stats, "label")
        .selectExpr(
            "bag", "label", f"ln(rows) + length * {unseen_log_prob} + evidence AS score"
        )
        .selectExpr("*", "exp(score - max(score) OVER (PARTITION BY bag)) AS odds")
    )
    predictions = scores.groupBy("bag").agg(
        F.expr("max(struct(score, label)).label AS predicted_type"),
        F.expr("1 / sum(odds) AS confidence"),
    )
    return keyed_df.join(stage_frame(predictions), "bag").drop("bag")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    label_counts = predictions.groupBy("known_type").agg(
        F.expr("count_if(split = 'train') AS train"),
        F.expr("count_if(split = 'test') AS test"),
        F.expr("count_if(split = 'test' AND predicted_type = known_type) AS hits"),
    )
    return label_counts.selectExpr(
        "coalesce(sum(train), 0) AS train_rows",
        "coalesce(sum(test), 0) AS test_rows",
        "try_divide(sum(hits), sum(test)) AS accuracy",
        "try_divide(max(struct(train, test)).test, sum(test)) AS baseline_accuracy",
    )


def estimate_probability(examples: DataFrame, label_column: str) -> DataFrame:
    """Add the ``probability`` that a boolean column is true, predicted from ``tokens``."""
    train_df = examples.filter("split = 'train'").withColumn(
        "label", F.col(label_column).cast("double")
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return examples.withColumn("probability", F.lit(positive_rate).cast("double"))
    scored_df = _fit_and_score(train_df, examples)
    return scored_df.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def held_out_auc(
    predictions: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Return one row with the ROC AUC on the test set, giving ties half credit.

    The AUC is computed from the ranks of the positives, found by range-partitioning the exact scores.
    """
    test_df = predictions.filter("split = 'test'").select(label_column, score_column)
    score_groups = with_row_number(test_df, "rank", order=[score_column]).groupBy(
        score_column
    )
    return score_groups.agg(
        F.avg("rank").alias("rank"),
        F.count_if(label_column).alias("positives"),
        F.count("*").alias("n"),
    ).selectExpr(
        "coalesce(sum(n), 0) AS test_rows",
        """try_divide(sum(positives * rank) - sum(positives) / 2 * (sum(positives) + 1),
                      double(sum(positives)) * sum(n - positives)) AS area_under_roc""",
    )
