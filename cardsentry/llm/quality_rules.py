"""Rule-based quality filtering of documents, and of the hosts that they come from.

Each document is held to a few rules. Failures are then counted by host, and each host's rate is
shrunk towards a beta prior that is fitted to all hosts, so that a small host is not condemned by a
few documents. A host that fails too often loses its passing documents too. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    var_pop,
    xxhash64,
    zeroifnull,
)

from cardsentry.llm.columns import WORD_PATTERN, let, null_to_empty, words
from cardsentry.operators.lookup import Lookup
from cardsentry.storage.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
URL_HOST_PATTERN = (
    r"^(?:[a-z0-9+.-]*:?//)?+(?:[^/?#]*@)?+(?:www\.)?(\[.*?]|[^/?#:\s]*[^/?#:\s.])"
)
WINDOW_WORDS = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The prior counts for no fewer and no more documents than this.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The first two are the base rules, which reject a document. All count against its host.

    A host is rejected if its failure rate exceeds ``max_host_failure_rate``, both as observed and
    as shrunk, the latter by ``host_margin`` standard deviations of the posterior.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_dup_lines_per_word: float = 0.1
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def fails_base(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def fails_any(self) -> Column:
        n_words = col("n_words")
        return (
            self.fails_base()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_lines_per_word * n_words)
            | (col("word_chars") > self.max_mean_word_length * n_words)
        )


def extract_domain(url: Column | str) -> Column:
    """A URL's host in lower case, without ``www.``, a final dot, user or port; null if it has none.

    The scheme may be missing. Pass this as ``host`` to judge crawled pages by their site.
    """
    return nullif(regexp_extract(lower(trim(url)), URL_HOST_PATTERN, 1), lit(""))


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``COUNTS``, and the verdicts.

    These are ``base_failed``, the ``host`` with its shrunk ``host_failure_rate``, and ``kept``. The
    counts are the words, their code points, the symbols, the lines that have a word and repeat an
    earlier one, and the words inside any three-word window that occurs more than once.

    Null and empty texts count zero and fail. A document without a host is judged alone. Repeated
    rows each count. A text of n words takes n log n time, and no text is shuffled.
    """
    return _apply_rules(docs, [col("doc_id")], host, rules)


def drop_rejected(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_documents`` marks as kept."""
    judged = _apply_rules(docs, [struct("*").alias("document")], host, rules)
    return judged.filter("kept").select("document.*")


def _apply_rules(
    docs: DataFrame, carried: Sequence[Column], host: Column | str, rules: QualityRules
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    counted = materialize(
        docs.select(*carried, host.alias("host"), _text_counts(col("text")))
    )
    hosts = materialize(
        counted.dropna(subset="host")
        .groupBy("host")
        .agg(
            count("*").alias("documents"), count_if(rules.fails_any()).alias("failures")
        )
    )
    host_passed = coalesce(~col("host_rejected"), lit(True))
    return (
        Lookup(evaluate_hosts(hosts, rules), ["host"])
        .join(counted, "left")
        .withColumn("base_failed", rules.fails_base())
        .withColumn("kept", ~col("base_failed") & host_passed)
        .drop("host_rejected")
    )


def evaluate_hosts(hosts: DataFrame, rules: QualityRules) -> DataFrame:
    """``host_failure_rate`` and ``host_rejected``, from ``documents`` and ``failures`` by host."""
    mean, strength = estimate_beta_prior(hosts)
    weight = col("documents") + strength
    rate = (col("failures") + mean * strength) / weight
    lower_bound = rate - rules.host_margin * sqrt(rate * (1 - rate) / (weight + 1))
    least_rate = least(lower_bound, col("failures") / col("documents"))
    is_rejected = least_rate > rules.max_host_failure_rate
    return hosts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (alpha + beta) of the hosts' true failure rates, by the method of moments.

    Observed rates vary by chance as well, the more so the smaller the hosts. Only the variance
    beyond that is credited to real differences; without any, the prior is as strong as allowed.
    """
    rate = col("failures") / col("documents")
    moments = avg(rate), var_pop(rate), avg(1 / col("documents"))
    mean, variance, chance_share = hosts.agg(*map(zeroifnull, moments)).first()
    weakest, strongest = PRIOR_STRENGTH_RANGE
    greatest_variance = mean * (1 - mean)
    excess = variance - chance_share * greatest_variance
    if excess <= 1e-12:
        return mean, strongest
    return mean, min(max((greatest_variance - variance) / excess, weakest), strongest)


def _text_counts(text: Column) -> Column:
    """Generates the ``COUNTS`` as columns, splitting the text into words only once."""
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(all_words: Column) -> Column:
        values = (
            size(all_words),
            length(array_join(all_words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(lines, lambda found: size(found) - size(array_distinct(found))),
            _repeated_word_count(all_words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    return inline(transform(array(words(text)), counts))


def _repeated_word_count(all_words: Column) -> Column:
    """Sorts the windows by hash, which is quick, and then the few that share one by their words."""
    low_bits = 2**32 - 1

    def window(start: Column) -> list[Column]:
        return [all_words[start + step] for step in range(WINDOW_WORDS)]

    def spelt(packed: Column) -> Column:
        start = packed.bitwiseAND(low_bits).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    openers = F.slice(
        all_words, 1, greatest(size(all_words) - WINDOW_WORDS + 1, lit(0))
    )
    hashed = transform(openers, lambda _, at: shiftleft(xxhash64(*window(at)), 32) + at)
    suspects = _items_with_duplicate_keys(hashed, lambda packed: shiftright(packed, 32))
    repeated = _items_with_duplicate_keys(
        transform(suspects, spelt), lambda found: found["words"]
    )
    covered = transform(
        repeated["start"], lambda at: sequence(at, at + WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered)))


def _items_with_duplicate_keys(items: Column, key) -> Column:
    """The items whose key another one has too. Sorting the items must sort their keys."""

    def with_equal_neighbour(in_order: Column) -> Column:
        def has_one(item: Column, at: Column) -> Column:
            before, after = (key(get(in_order, at + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(in_order, has_one)

    return let(sort_array(items), with_equal_neighbour)
