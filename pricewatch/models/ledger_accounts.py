"""Predict a ledger entry's counter-account from its description."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    signum,
    struct,
    transform,
    xxhash64,
)

from pricewatch.operators.joins import join_lookup
from pricewatch.operators.ledger import LINE_KEYS
from pricewatch.plans.ledger.extraction import read_entries
from pricewatch.settings import COMPANY_BANNER
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

PREDICT_FROM = date(2025, 2, 15)

# Pseudocount of negative examples per rule, so low-support rules do not outrank frequent ones.
_RELIABILITY_SMOOTHING = 3


def ledger_account_model(
    spark: SparkSession,
    data_dir: str,
    predict_from: date = PREDICT_FROM,
    company_banner: str = COMPANY_BANNER,
) -> DataFrame:
    """Predict each recent entry's counter-account, to fill missing accounts and flag wrong ones.

    The model is a decision list trained on non-suspect entries before ``predict_from``. Each
    feature, such as a word on the debit side, yields a rule predicting its most frequent account.
    An entry is assigned the account of its most reliable matching rule.
    """
    entries = materialize(
        read_entries(Tables(spark, data_dir), company_banner)
        .filter("NOT suspect AND entry_date IS NOT NULL")
        .withColumn(
            "words", regexp_extract_all(lower("description"), lit(r"\p{L}+"), 0)
        )
        .select(
            *LINE_KEYS, "account", "entry_date", _build_hashed_features().alias("cues")
        )
    )
    is_past = col("entry_date") < predict_from
    train_df = entries.filter(is_past & (col("account") != ""))
    rules = _learn_rules(train_df.withColumn("cue", explode("cues")), "cue")
    matched = join_lookup(
        entries.filter(~is_past).withColumn("cue", explode("cues")), rules, ["cue"]
    )
    best_rules = matched.groupBy(*LINE_KEYS, "account").agg(F.max("rule").alias("rule"))
    # The default rule applies to every entry and has no join key, so use a scalar subquery.
    selected_rule = greatest("rule", _learn_rules(train_df).scalar())
    return best_rules.select(
        *LINE_KEYS, "account", selected_rule["account"].alias("predicted_account")
    )


def _learn_rules(train_df: DataFrame, *feature_cols: str) -> DataFrame:
    """Learn a ``rule`` per feature value: the most frequent ``account`` and its ``reliability``."""
    reliability = F.max("count") / (F.sum("count") + _RELIABILITY_SMOOTHING)
    account = F.max(struct("count", "account"))["account"]
    rule = struct(reliability.alias("reliability"), account.alias("account"))
    return (
        train_df.groupBy(*feature_cols, "account")
        .count()
        .groupBy(*feature_cols)
        .agg(rule.alias("rule"))
    )


def _build_hashed_features() -> Column:
    """Build an array of hashed features from an entry's metadata and description.

    Each word is crossed with the first word, because a reversal repeats the original entry's
    description after a one-word prefix and swaps debit and credit.
    """
    side = signum(expr("debit - credit"))
    first_word = get("words", 0)

    def hash_feature(feature_type: str, *cols: Column | str) -> Column:
        return xxhash64(lit(feature_type), *cols)

    entry_features = array(
        hash_feature("origin", side, "origin"),
        hash_feature("unit", side, "origin", "establishment", "business_unit"),
        hash_feature("opening", side, "origin", first_word),
    )
    word_features = transform(
        array_distinct("words"),
        lambda word: hash_feature("word", side, first_word, word),
    )
    return concat(entry_features, word_features)
