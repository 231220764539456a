"""A classifier trained on rule-labeled titles that suggests role families for unmatched titles.

Features come only from the title text: word unigrams, word bigrams and character trigrams. The trigrams
let the model recognize misspellings such as ``sofware enginer``.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.titles import RoleRule, rule_branches
from sponsorscope.operators.labeling import with_first_label
from sponsorscope.operators.partitioning import spread
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

_NUM_FEATURES = 1 << 13
_MAX_ITERATIONS = 15
_REG_PARAM = 0.01


def learned_title_roles(warehouse: Warehouse, rules: Sequence[RoleRule]) -> DataFrame:
    """Predict the role family of each distinct title. Labeled titles first seen in the latest year are held out."""
    labeled_df = materialize(_split_titles(warehouse, rules))
    titles_df = materialize(_with_terms(spread(labeled_df, "title")))
    passthrough_cols = ("title", "split", "rule_family")
    # Safe to collect: there is at most one row per rule.
    families = sorted(
        row[0]
        for row in titles_df.filter("split = 'train'")
        .select("rule_family")
        .distinct()
        .collect()
    )
    if not families:
        return titles_df.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted_family",
            "double(NULL) AS confidence",
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    features_df = hashing_tf.transform(titles_df)
    train_df = features_df.filter("split = 'train'").withColumn(
        "label", F.array_position(F.lit(families), F.col("rule_family")) - 1
    )
    model = LogisticRegression(
        family="multinomial", maxIter=_MAX_ITERATIONS, regParam=_REG_PARAM
    ).fit(train_df)
    return model.transform(features_df).select(
        *passthrough_cols,
        F.get(F.lit(families), F.col("prediction").cast("int")).alias(
            "predicted_family"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _split_titles(warehouse: Warehouse, rules: Sequence[RoleRule]) -> DataFrame:
    titles_df = (
        warehouse.fact_applications.filter("job_title IS NOT NULL")
        .groupBy(F.expr("lower(job_title) AS title"))
        .agg(
            (F.min("fiscal_year") == F.lit(warehouse.years.latest_year)).alias("is_new")
        )
    )
    return with_first_label(
        titles_df, "rule_family", rule_branches("title", rules)
    ).selectExpr(
        "title",
        "CASE WHEN rule_family IS NULL THEN 'unlabeled' WHEN is_new THEN 'test' ELSE 'train' END AS split",
        "rule_family",
    )


def _with_terms(titles_df: DataFrame) -> DataFrame:
    word_bigrams = (
        "transform(words, (word, i) -> concat_ws('_', word, get(words, i + 1)))"
    )
    char_trigrams = (
        "regexp_extract_all(concat(' ', array_join(words, ' '), ' '), '(?=(...))')"
    )
    tokenized_df = titles_df.selectExpr(
        "*", r"regexp_extract_all(title, r'\p{L}+', 0) AS words"
    )
    return tokenized_df.selectExpr(
        "* EXCEPT (words)", f"concat(words, {word_bigrams}, {char_trigrams}) AS terms"
    )
