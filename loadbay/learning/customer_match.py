"""Predict whether a buyer and a customer are the same person, using manual reviews as labels.

Implements the record linkage model of Fellegi and Sunter (1969). Each field of a pair gets an
agreement level, weighted by how much more often it occurs among matches than non-matches. The
labels, rather than a fixed rule, thus determine how weak a signal a shared phone number or surname
is within a household.
"""

import math
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    left,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
)

from loadbay.functions.arrays import array_literal
from loadbay.functions.text import (
    normalize_email,
    normalize_text,
    normalize_phone,
    words,
)
from loadbay.functions.times import moment
from loadbay.operators.lookup import lookup
from loadbay.scratch import materialize
from loadbay.sources import partner, shop
from loadbay.sources.reader import read_table
from loadbay.tables import Table

MATCH_REVIEWS = Table(
    "match_reviews",
    {
        "review_id": "bigint",
        "buyer_id": "bigint",
        "customer_id": "bigint",
        "same_person": "boolean",
        "queued_at": "timestamp_ntz",
    },
)

# Fuzzy matching allows one edit per this many characters.
CHARACTERS_PER_TYPO = 5


@dataclass(frozen=True)
class MatchModel:
    """The prior log odds of a match and the weight that each agreement level adds."""

    prior: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, pairs: DataFrame) -> "MatchModel":
        """Fit the model on pairs from :func:`add_match_evidence` that have a same_person label."""
        total_key = "any"
        evidence = explode(array_append("evidence", total_key)).alias("evidence")
        level_counts = (
            pairs.select("same_person", evidence)
            .groupBy("same_person", "evidence")
            .count()
        )
        # Safe to collect: two counts per level, and fewer than twenty levels.
        counts = Counter(
            {
                (is_match, level): count
                for is_match, level, count in level_counts.collect()
            }
        )
        num_matches, num_non_matches = (
            counts[is_match, total_key] + 1 for is_match in (True, False)
        )

        def compute_weight(level: str) -> float:
            # A pseudocount of one, split by class proportion, shrinks rare levels' weights towards 0.
            smoothing = 1 / (num_matches + num_non_matches)
            m_probability = counts[True, level] / num_matches + smoothing
            return math.log(
                m_probability / (counts[False, level] / num_non_matches + smoothing)
            )

        levels = sorted({level for _, level in counts} - {total_key})
        return cls(
            math.log(num_matches / num_non_matches),
            {level: compute_weight(level) for level in levels},
        )

    def score(self) -> Column:
        """Return the match probability for rows from :func:`add_match_evidence`."""
        weights = map_from_arrays(
            array_literal(self.weights, "string"),
            array_literal(self.weights.values(), "double"),
        )
        log_odds = aggregate(
            "evidence",
            lit(self.prior),
            lambda acc, level: acc + coalesce(try_element_at(weights, level), lit(0.0)),
        )
        return 1 / (1 + exp(-log_odds))


def add_match_evidence(
    pairs: DataFrame, buyers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``evidence`` to (buyer_id, customer_id) pairs: field agreement levels like 'city:same'.

    ``buyers`` and ``customers`` must use warehouse column names and have one row per customer_id.
    """
    with_buyer = lookup(
        pairs, _normalize_records(buyers).toDF("buyer_id", "buyer"), ["buyer_id"]
    )
    enriched_pairs = lookup(
        with_buyer,
        _normalize_records(customers).toDF("customer_id", "customer"),
        ["customer_id"],
        keys_like=pairs,
    )
    same_surname = _is_exact_match("surname")
    evidence = array(
        _agreement_level(
            "name",
            close=_is_fuzzy_match("name"),
            same_initial=same_surname & _is_exact_match("initial"),
            same_surname=same_surname,
        ),
        _agreement_level(
            "email",
            same_mailbox=_is_exact_match("mailbox"),
            close=_is_fuzzy_match("mailbox"),
        ),
        _agreement_level("phone"),
        _agreement_level("city"),
    )
    return enriched_pairs.select(*pairs.columns, evidence.alias("evidence"))


def learn_customer_match(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Train on labelled pairs queued before ``learn_before`` and score all other pairs."""
    buyers = read_table(spark, data_dir, partner.BUYERS)
    pairs = materialize(
        add_match_evidence(
            read_table(spark, data_dir, MATCH_REVIEWS),
            partner.conform_buyers(partner.current_buyers(buyers)),
            read_table(spark, data_dir, shop.CUSTOMERS),
        )
    )
    is_training_row = isnotnull("same_person") & (
        col("queued_at") < moment(learn_before)
    )
    model = MatchModel.fit(pairs.filter(is_training_row))
    return pairs.filter(~is_training_row).select(
        "review_id", "buyer_id", "customer_id", model.score().alias("score")
    )


def _normalize_records(records: DataFrame) -> DataFrame:
    """Return customer_id and a struct of the record's fields, normalized for comparison."""
    name_words = col("name_words")
    email = col("email")
    mailbox = regexp_replace(substring_index(email, "@", 1), r"\P{L}+", "")
    normalized_fields = {
        "name": array_join(sort_array(name_words), " "),
        "surname": try_element_at(name_words, lit(-1)),
        "initial": left(get(name_words, 0), lit(1)),
        "email": email,
        "mailbox": mailbox,
        "phone": normalize_phone("phone"),
        "city": normalize_text("city"),
    }
    profile = struct(
        *(
            nullif(column, lit("")).alias(field)
            for field, column in normalized_fields.items()
        )
    )
    prepared = records.withColumns(
        {"name_words": words("name"), "email": normalize_email("email")}
    )
    return prepared.select("customer_id", profile)


def _is_exact_match(field: str) -> Column:
    return expr(f"buyer.{field} = customer.{field}")


def _is_fuzzy_match(field: str) -> Column:
    return expr(
        f"levenshtein(buyer.{field}, customer.{field})"
        f" <= length(buyer.{field}) DIV {CHARACTERS_PER_TYPO}"
    )


def _agreement_level(field: str, **partial_agreements: Column) -> Column:
    levels = {
        "missing": _is_exact_match(field).isNull(),
        "same": _is_exact_match(field),
        **partial_agreements,
    }
    cases = [when(condition, f"{field}:{level}") for level, condition in levels.items()]
    return coalesce(*cases, lit(f"{field}:different"))
