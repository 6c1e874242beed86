"""Rule-based quality filtering, backed by a ledger of per-document metrics and failure bitmasks.

The ledger is built in a single scan of the texts, without a shuffle. A policy is a versioned set
of rules represented as a bitmask, so applying another policy or running rule ablations only reads
the ledger. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.llm.words import (
    WORD_PATTERN,
    count_matches,
    let,
    null_to_empty,
    window_starts,
    words,
)

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``fails`` is a SQL predicate over the metrics.

    ``bit`` must not change, because persisted ledgers depend on it.
    """

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
    Rule(6, "few_letters", "100 * n_letterless_words > 30 * n_words"),
    Rule(7, "shouting", "100 * n_capital_runs > 50 * n_words"),
    Rule(8, "cut_off_lines", "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "broken_encoding", "100 * n_broken_chars > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of ``rules`` that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the ``failures`` bitmask passes this policy."""
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, RULES[:2])
CURRENT_POLICY = Policy(3, RULES[:10])
POLICIES = (BASE_POLICY, Policy(2, RULES[:6]), CURRENT_POLICY)


def _filter_adjacent_duplicates(items: Column, sorted_keys: Column) -> Column:
    """Keep the ``items`` whose corresponding entry in ``sorted_keys`` equals an adjacent entry."""

    def is_duplicate(keys: Column, i: Column) -> Column:
        return (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1))

    return let(
        sorted_keys, lambda keys: F.filter(items, lambda _, i: is_duplicate(keys, i))
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these finds the few candidates cheaply; only those are sorted and compared by text.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [tokens[pos + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash(_: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(pos)), 32) + pos

    def resolve_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(concat_ws(" ", *ngram_at(pos)).alias("words"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = let(
        sort_array(transform(window_starts(tokens, _WINDOW_WORDS), pack_hash)),
        lambda packed: _filter_adjacent_duplicates(
            packed, transform(packed, _unpack_hash)
        ),
    )
    starts = let(
        sort_array(transform(candidates, resolve_ngram)),
        lambda ngrams: _filter_adjacent_duplicates(ngrams["at"], ngrams["words"]),
    )
    return let(sort_array(starts), count_covered_words)


def _unpack_hash(packed: Column) -> Column:
    return shiftright(packed, 32)


def measurements(text: Column | str) -> Column:
    """Return a struct of the metrics used by the rules. Lines without words are not counted."""
    all_lines = split(null_to_empty(text), "\n")

    def build_metrics(tokens: Column, lines: Column) -> Column:
        ellipsis_lines = F.filter(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        )
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_ellipsis_lines": size(ellipsis_lines),
            "n_letterless_words": count_matches(
                concat(lit(" "), text), r"\s[^\s\pL]++(?!\S)"
            ),
            "n_capital_runs": count_matches(text, r"\p{Lu}\p{Lu}+"),
            "n_broken_chars": count_matches(text, r"[\x00-\x08\uFFFD]"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    content_lines = F.filter(all_lines, lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(content_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[Rule]
) -> DataFrame:
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    bits = (when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules)
    # Filters on a generator's output are not pushed down, so they never recompute the metrics.
    metrics = docs.select(passthrough_col, inline(array(measurements("text"))))
    return metrics.withColumn("failures", reduce(add, bits, lit(0).cast("bigint")))


def build_rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the metrics and the ``failures`` bitmask for each row of ``docs``.

    A null text is treated as empty: all its metrics are 0 and it fails ``too_short``. Rows are
    evaluated independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    return _evaluate_rules(docs, col("doc_id"), rules)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns. A null text is treated as empty."""
    evaluated = _evaluate_rules(docs, struct("*").alias("row"), policy.rules)
    return evaluated.filter(policy.keeps(col("failures"))).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy from ledger totals per failure bitmask.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained``
    count the documents, and their words, that fail only this rule of the policy and would be kept
    without it. ``implied`` is the bitmask of the other rules that every failing document also
    fails, or null if no document fails. An empty ledger produces no rows.
    """
    rule_structs = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("own"),
            lit(policy.mask - (1 << rule.bit)).cast("bigint").alias("rest"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    fails_rule = col("failures").bitwiseAND(col("own")) != 0
    other_failures = col("failures").bitwiseAND(col("rest"))

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
        .select("*", inline(array(*rule_structs)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if(~fails_rule & (other_failures == 0), "n_docs").alias("n_kept"),
            sum_if(fails_rule, "n_docs").alias("n_failed"),
            sum_if(fails_rule & (other_failures == 0), "n_docs").alias("n_regained"),
            sum_if(fails_rule & (other_failures == 0), "n_words").alias(
                "words_regained"
            ),
            bit_and(when(fails_rule, other_failures)).alias("implied"),
        )
    )
