"""Rule-based license detection using only built-in Spark functions.

Each text is tokenized once. Rules are indexed by their leading keyword, and a rule's regular
expression is evaluated only on a short window of words starting at that keyword. The cost per text
is therefore nearly independent of the number of rules. Overlapping detections are resolved by
priority and containment. All operations are row-level, so no shuffle is needed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    transform,
    translate,
    when,
)

from pricewatch.llm.license_rules import MAX_RULE_WORDS, RULES, Rule

_WORD = r"[\p{Alnum}\P{ASCII}]+"
_RULE_INDEX_SCHEMA = (
    "map<string, array<struct<pattern: string, label: string, priority: int, precedence: int,"
    " confidence: double, base: boolean>>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licenses in rows of ``doc_id`` and ``text``, returning one row per input row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Word positions are zero-based, and ``n_words`` is the word count.

    - ``detections`` holds the matches left after overlap resolution, each with ``first_word``,
      ``last_word``, ``label`` and ``confidence``. ``score`` is the highest confidence, or 0.
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` hold the count, first and last
      start positions, and labels of all base rule matches, including suppressed ones.
    - ``labels`` combines detection and base labels. Both label lists are deduplicated, sorted and
      comma-separated.

    Null text is treated as empty, giving zero words, empty labels and null positions. Duplicate
    rows and null IDs are preserved, and other input columns are ignored.
    """
    words = regexp_extract_all(_ascii_lower(coalesce("text", lit(""))), lit(_WORD), 0)
    tokenized_df = docs.select("doc_id", words.alias("words"))
    matched_df = tokenized_df.select(
        "doc_id",
        size("words").alias("n_words"),
        _matches(col("words"), rules).alias("places"),
    )
    candidates_df = matched_df.select(
        "doc_id",
        "n_words",
        F.filter(flatten("places"), lambda match: match["base"]).alias("base"),
        transform("places", lambda matches: array_max(matches)).alias("best"),
    )
    resolved_df = candidates_df.withColumn("detections", _resolve_overlaps(col("best")))
    return resolved_df.select(
        "doc_id",
        col("n_words").cast("long"),
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").cast("long").alias("first_word"),
        array_max("base.first_word").cast("long").alias("last_word"),
        _join_distinct_labels(col("base.label")).alias("base_labels"),
        _join_distinct_labels(concat("base.label", "detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
        "detections",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return an array of matches for each word position where a rule matches, in text order.

    Struct fields are ordered so that ``array_max`` selects the highest priority, breaking ties by
    longest match and then by earliest rule.
    """
    rule_index = _build_rule_index(rules)
    rule_map = from_json(lit(json.dumps(rule_index)), _RULE_INDEX_SCHEMA)
    starts = array_compact(
        transform(words, lambda word, i: when(word.isin(*rule_index), i))
    )

    def extract_window(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, MAX_RULE_WORDS), " ")
        return struct(start.alias("at"), text.alias("text"))

    def apply_rule(window: Column, rule: Column) -> Column:
        matched_text = regexp_substr(window["text"], rule["pattern"])
        return struct(
            rule["priority"].alias("priority"),
            (window["at"] + regexp_count(matched_text, lit(" "))).alias("last_word"),
            *(
                rule[name].alias(name)
                for name in ("precedence", "label", "confidence", "base")
            ),
            window["at"].alias("first_word"),
        )

    def match_window(window: Column) -> Column:
        results = transform(
            rule_map[words[window["at"]]], lambda rule: apply_rule(window, rule)
        )
        return F.filter(results, lambda match: match["last_word"].isNotNull())

    matches_by_position = transform(transform(starts, extract_window), match_window)
    return F.filter(matches_by_position, lambda matches: size(matches) > 0)


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches that overlap a higher-priority match or are contained in an equal-priority one.

    There is at most one match per start position, so only a bounded number of neighbours needs
    checking, regardless of the total match count. Unlabelled matches only suppress other matches.
    """

    def suppresses(other: Column, match: Column) -> Column:
        first = match["first_word"]
        last = match["last_word"]
        overlaps = (other["first_word"] <= last) & (other["last_word"] >= first)
        contains = (other["first_word"] < first) & (other["last_word"] >= last)
        priority_diff = other["priority"] - match["priority"]
        return ((priority_diff > 0) & overlaps) | ((priority_diff == 0) & contains)

    def should_keep(match: Column, i: Column) -> Column:
        nearby = F.slice(
            matches, greatest(i + 1 - MAX_RULE_WORDS, lit(1)), 2 * MAX_RULE_WORDS
        )
        return match["label"].isNotNull() & ~exists(
            nearby, lambda other: suppresses(other, match)
        )

    def to_detection(match: Column) -> Column:
        field_names = ("first_word", "last_word", "label", "confidence")
        return struct(*(match[name].alias(name) for name in field_names))

    return transform(F.filter(matches, should_keep), to_detection)


def _build_rule_index(rules: Sequence[Rule]) -> dict[str, list[dict]]:
    rule_index = {}
    for i, rule in enumerate(rules):
        entry = rule._asdict() | {
            "pattern": f"^(?:{rule.pattern})(?![^ ])",
            "precedence": -i,
        }
        for keyword in rule.keywords():
            rule_index.setdefault(keyword, []).append(entry)
    return rule_index


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
