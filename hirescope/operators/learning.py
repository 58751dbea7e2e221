"""Learned labels and estimates from Silver postings, trained with Spark ML.

Training and scoring are distributed: the text pipeline (tokens and hashed term
frequencies), naive Bayes and decision trees run as Spark jobs, and scoring is a
``transform`` over all of Silver. Held-out rows are chosen by a hash of the
posting id, which is independent of every label and target.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.sizing import broadcast_if_small

log = logging.getLogger("hirescope")


def held_out(job_id: Column, percent: int = 20) -> Column:
    """True for about ``percent``% of postings, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(job_id), F.lit(100)) < percent


def text_features(df: DataFrame) -> DataFrame:
    """Adds ``text``: the lower-cased title, the input of the text pipeline."""
    return df.withColumn("text", F.coalesce("title_clean", F.lit("")))


@dataclass
class ClassifierReport:
    label: str
    held_out_rows: int
    model_accuracy: float
    rule_accuracy: float
    used: str


def word_model(label: str, rule: str):
    """Multinomial naive Bayes over hashed words and word pairs of title and
    role, with the rule's label added as a token. One pass over the data."""
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement=(
            "SELECT *, array_union(words, array(concat('rule ', coalesce(`" + rule
            + "`, '')))) AS words_rule FROM __THIS__")),
        HashingTF(inputCol="words_rule", outputCol="tf_words", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="y", predictionCol="y_hat",
                   smoothing=0.5, modelType="multinomial"),
    ]


def keyword_model(label: str, rule: str, keywords: list[str], depth: int = 6):
    """A decision tree over keyword indicators (anywhere, and as a whole word)
    and the rule's label: it learns where the substring rules go wrong."""
    from hirescope.functions.classify import _whole_word_pattern
    flags = []
    for i, kw in enumerate(keywords):
        quoted = kw.replace("'", "''")
        pattern = _whole_word_pattern(kw).replace("\\", "\\\\").replace("'", "\\'")
        flags.append(f"CAST(instr(title_clean, '{quoted}') > 0 AS DOUBLE) AS kw_any_{i}")
        flags.append(f"CAST(title_clean RLIKE '{pattern}' AS DOUBLE) AS kw_word_{i}")
    names = [f"kw_any_{i}" for i in range(len(keywords))] + [
        f"kw_word_{i}" for i in range(len(keywords))]
    return [
        SQLTransformer(statement="SELECT *, " + ", ".join(flags) + " FROM __THIS__"),
        StringIndexer(inputCol=rule, outputCol="rule_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rule_ix"], outputCols=["rule_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=names + ["rule_vec"], outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="y", predictionCol="y_hat",
                               maxDepth=depth, minInstancesPerNode=2),
    ]


def fit_labels(rows: DataFrame, label: str, stages):
    """Index the label on the training rows, then fit the feature stages and model."""
    label_index = StringIndexer(inputCol=label, outputCol="y", handleInvalid="skip").fit(rows)
    model = Pipeline(stages=stages).fit(label_index.transform(rows))
    to_label = IndexToString(inputCol="y_hat", outputCol="_model", labels=label_index.labels)
    return lambda df: to_label.transform(model.transform(df))


def _accuracy(df: DataFrame, predicted: str, label: str) -> tuple[int, float]:
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col(predicted) == F.col(label)).cast("double")).alias("acc")).first()
    return int(row["n"]), float(row["acc"] or 0.0)


def learn_labels(silver: DataFrame, labels: DataFrame, label: str, rule: str, output: str,
                 stages_for) -> tuple[DataFrame, ClassifierReport]:
    """Train on reviewed postings outside the hold-out, score every Silver row.

    A second hash split inside the training rows picks between the model and
    the rules, so the held-out rows never influence the choice. ``stages_for``
    builds fresh feature and model stages for each fit.
    """
    silver = text_features(silver)
    labelled = silver.join(labels, "job_id", "inner").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = labelled.where(~held_out(F.col("job_id")))
        test = labelled.where(held_out(F.col("job_id")))
        inner_valid = F.pmod(F.xxhash64(F.col("job_id"), F.lit("validation")), F.lit(4)) == 0
        probe = fit_labels(train.where(~inner_valid), label, stages_for())
        valid = train.where(inner_valid)
        _, model_valid = _accuracy(probe(valid), "_model", label)
        _, rule_valid = _accuracy(valid, rule, label)
        use_model = model_valid >= rule_valid

        predict = fit_labels(train, label, stages_for())
        n, model_acc = _accuracy(predict(test), "_model", label)
        _, rule_acc = _accuracy(test, rule, label)
        report = ClassifierReport(label, n, model_acc, rule_acc,
                                  "model" if use_model else "rules")
        log.info("%s", report)
    finally:
        labelled.unpersist()
    if use_model:
        out = predict(silver).select("job_id", F.col("_model").alias(output))
    else:
        out = silver.select("job_id", F.col(rule).alias(output))
    return out, report


@dataclass
class EstimatorReport:
    held_out_rows: int
    model_mae: float
    baseline_mae: float


def _has_salary_range() -> Column:
    lo, hi = F.col("salary_min"), F.col("salary_max")
    return (lo.isNotNull() & ~F.isnan(lo) & hi.isNotNull() & ~F.isnan(hi) & (lo <= hi))


#: Groups whose median midpoint is learned, coarsest first.
LEVELS = [["capability_domain"], ["capability_domain", "seniority"], ["title_clean"]]
#: The coarser estimate weighs as much as this many examples of a group.
PRIOR = 10


def _medians(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.percentile_approx("target", 0.5, 10_000).alias(name),
                                   F.count(F.lit(1)).alias(f"{name}_n"))


def fit_midpoint_medians(train: DataFrame) -> tuple[list[DataFrame], float | None]:
    """Median salary midpoints per group of each level, and over all rows. The
    median minimises absolute error. Small tables are marked for broadcast, so
    that scoring does not shuffle all postings on a few domains."""
    tables = [broadcast_if_small(_medians(train, keys, f"m_{i}")) for i, keys in enumerate(LEVELS)]
    return tables, train.agg(F.percentile_approx("target", 0.5, 10_000)).first()[0]


def score_midpoints(rows: DataFrame, tables: list[DataFrame], overall: float | None) -> DataFrame:
    """Adds ``predicted_midpoint``: the overall median, drawn at each finer level
    towards the group's own median, the more so the more examples the group has."""
    estimate = F.lit(overall).cast("double")
    for i, (keys, table) in enumerate(zip(LEVELS, tables)):
        rows = rows.join(table, keys, "left")
        median, n = F.col(f"m_{i}"), F.col(f"m_{i}_n")
        estimate = F.coalesce((n * median + PRIOR * estimate) / (n + PRIOR), estimate)
    return rows.withColumn("predicted_midpoint", F.greatest(estimate, F.lit(0.01)))


def estimate_midpoints(silver: DataFrame) -> tuple[DataFrame, EstimatorReport]:
    """Train on postings stating a salary range outside the hold-out; score all."""
    examples = (silver.where(_has_salary_range())
                .withColumn("target", (F.col("salary_min") + F.col("salary_max")) / 2)
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        tables, overall = fit_midpoint_medians(examples.where(~held_out(F.col("job_id"))))
        judged = score_midpoints(examples.where(held_out(F.col("job_id"))), tables, overall)
        row = judged.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.col("predicted_midpoint") - F.col("target"))).alias("model"),
            F.avg(F.abs(F.coalesce(F.col("m_0"), F.lit(overall)) - F.col("target")))
            .alias("baseline")).first()
        report = EstimatorReport(int(row["n"]), float(row["model"] or 0.0),
                                 float(row["baseline"] or 0.0))
        log.info("%s", report)
    finally:
        examples.unpersist()
    return score_midpoints(silver, tables, overall).select("job_id", "predicted_midpoint"), report
