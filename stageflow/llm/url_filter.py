"""Filter URLs with allow and block rules, falling back to a classifier trained on the URLs the rules match.

Allowed and blocked addresses (host plus path) each train a character-level variable-order Markov model with
Witten-Bell smoothing. An address that matches no rule is scored by its per-character log-likelihood ratio,
which is calibrated on held-out addresses to a probability of being allowed.

The models are stored as DataFrames and applied with joins, so they scale with the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.tables import sanitize_text
from stageflow.llm.training import Calibration
from stageflow.operators.joins import lookup_join
from stageflow.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Neither character can occur in a host or path, so they are safe to use as start and end markers.
START, END = "#", "?"
MAX_ORDER = 5
# N-grams below this count back off to shorter ones, so the context length adapts to the data.
MIN_COUNT = 2
# One in this many rule-matched addresses is held out of training for calibration.
HOLD_OUT = 5
MODELS = ("allowed", "blocked")
# Log ratios are summed as fixed-point integers at this scale, so scores do not depend on summation order.
STEPS_PER_NAT = 10**9


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: str | Column = "url") -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing only ASCII letters."""
    return F.translate(
        F.regexp_extract(sanitize_text(url), HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Match each ``url`` against the rules and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The path excludes any query or fragment. Host and path are empty for a null URL or one without ``://``.
    The longest matching rule takes precedence, with ties broken by rule order.
    """
    path = F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, 2)
    parsed_df = pages_df.select("page_id", url_host().alias("host"), path.alias("path"))
    rule_matches = [
        F.when(
            rule.fits(parsed_df.host, parsed_df.path),
            F.array(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    min_probability: float = 0.5,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Run ``apply_rules``, add ``log_ratio`` and ``allow_probability`` to every row, and fill in missing verdicts.

    Rows that match no rule are allowed if their probability is at least ``min_probability``. Training addresses
    are deduplicated. Unless the rules produce both allowed and blocked examples, the probability is 0.5.

    A null or malformed URL is scored as an empty address, and long URLs are not truncated. Rows are scored
    independently, even if duplicated. Other columns are ignored, and empty input produces empty output.
    """
    rule_results_df = materialize(
        apply_rules(pages_df, rules).withColumn("row", F.monotonically_increasing_id())
    )
    address = F.concat("host", "path")
    has_rule = F.col("rule").isNotNull()
    example_cols = address.alias("text"), (F.col("verdict") == ALLOW).cast("int").alias(
        "label"
    )
    is_held_out = F.pmod(F.xxhash64(address), F.lit(HOLD_OUT)) == 0
    counts_df = materialize(
        count_ngrams(
            rule_results_df.filter(has_rule & ~is_held_out)
            .select(*example_cols)
            .distinct(),
            max_order,
        )
    )
    ratios_df = materialize(
        log_ratios(
            rule_results_df.select("row", address.alias("text")), counts_df, max_order
        )
    )
    scored_df = rule_results_df.join(ratios_df, "row").drop("row")

    held_out_df = (
        scored_df.filter(has_rule & is_held_out)
        .select(*example_cols, "log_ratio")
        .distinct()
    )
    if (
        rule_results_df.filter(has_rule & is_held_out)
        .select("verdict")
        .distinct()
        .count()
        == 2
    ):
        calibration = Calibration.fit(held_out_df, F.col("log_ratio"))
    else:
        calibration = Calibration(slope=1.0, intercept=0.0)
    scored_df = scored_df.withColumn(
        "allow_probability", calibration(F.col("log_ratio"))
    )
    model_verdict = F.when(
        scored_df.allow_probability >= min_probability, ALLOW
    ).otherwise(BLOCK)
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def count_ngrams(examples_df: DataFrame, max_order: int) -> DataFrame:
    """Return ``allowed``, ``blocked`` and total (``both``) counts for each ``gram`` of up to ``max_order`` characters.

    Only the longest n-gram at each position is counted directly. Shorter n-grams are derived from its prefixes.
    """
    padded_text = F.concat(F.lit(START), "text", F.lit(END))
    ngrams = F.regexp_extract_all(
        padded_text, F.lit(f"(?s)(?=(.{{1,{max_order}}}))."), 1
    )
    longest_ngrams_df = (
        examples_df.select("label", F.explode(ngrams).alias("longest"))
        .groupBy("label", "longest")
        .count()
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("longest")),
        lambda order: F.left("longest", order),
    )
    grouped_ngrams = longest_ngrams_df.select(
        "label", "count", F.explode(prefixes).alias("gram")
    ).groupBy("gram")
    totals_df = grouped_ngrams.agg(
        F.sum(F.col("count") * F.col("label")).alias("allowed"),
        F.sum("count").alias("both"),
    )
    return totals_df.filter(F.col("both") >= MIN_COUNT).withColumn(
        "blocked", F.col("both") - F.col("allowed")
    )


def log_ratios(
    addresses_df: DataFrame, counts_df: DataFrame, max_order: int
) -> DataFrame:
    """Compute the per-character ``log_ratio`` of ``text`` for each ``row``, or zero if either model has no counts.

    The models are evaluated once per distinct n-gram, and the results are joined back to its occurrences.
    """
    if not all(counts_df.agg(*map(F.sum, MODELS)).first()):
        return addresses_df.select("row", F.lit(0.0).alias("log_ratio"))
    padded_text = F.concat(F.lit(START * (max_order - 1)), "text", F.lit(END))
    ngrams = F.regexp_extract_all(padded_text, F.lit(f"(?s)(?=(.{{{max_order}}}))."), 1)
    occurrences_df = addresses_df.select("row", F.explode(ngrams).alias("gram"))
    probabilities_df = character_probabilities(
        occurrences_df.select("gram").distinct(), counts_df
    )
    scaled_log_ratio = (
        (F.log(F.col("allowed") / F.col("blocked")) * STEPS_PER_NAT)
        .cast("long")
        .alias("steps")
    )
    scored_df = lookup_join(
        occurrences_df,
        materialize(probabilities_df.select("gram", scaled_log_ratio)),
        "gram",
        spread_by="row",
    )
    return scored_df.groupBy("row").agg(
        (F.sum("steps") / F.count("*") / STEPS_PER_NAT).alias("log_ratio")
    )


def character_probabilities(ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Estimate P(last character | context) for each distinct ``gram`` under the ``allowed`` and ``blocked`` models.

    The base distribution is uniform over all known characters plus one unknown symbol. Each longer context
    interpolates its own counts with the lower-order estimate; an unseen context leaves that estimate unchanged.
    """
    alphabet_size = counts_df.filter(F.length("gram") == 1).count()
    suffixes_df = ngrams_df.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.length("gram")))
    )
    suffixes_df = suffixes_df.withColumn("suffix", F.right("gram", "order")).withColumn(
        "context", _ngram_context("suffix")
    )
    with_counts_df = lookup_join(
        suffixes_df,
        counts_df.select(F.col("gram").alias("suffix"), *MODELS),
        "suffix",
        spread_by="gram",
    )
    with_weights_df = lookup_join(
        with_counts_df,
        _compute_context_weights(counts_df),
        "context",
        spread_by="gram",
        keys_from=suffixes_df,
    )

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        interpolated = (stats["count"] + stats["passed_on"] * lower_order_prob) / (
            stats["kept"] + stats["passed_on"]
        )
        return F.when(stats["kept"] > 0, interpolated).otherwise(lower_order_prob)

    def estimate_probability(model: str) -> Column:
        weight_cols = f"{model}_weights.kept", f"{model}_weights.passed_on"
        stats = F.struct("order", F.zeroifnull(model).alias("count"), *weight_cols)
        return F.aggregate(
            F.sort_array(F.collect_list(stats)), F.lit(1 / alphabet_size), interpolate
        ).alias(model)

    return with_weights_df.groupBy("gram").agg(*map(estimate_probability, MODELS))


def _ngram_context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)


def _compute_context_weights(counts_df: DataFrame) -> DataFrame:
    """Compute the retained n-gram count (``kept``) and the backoff weight (``passed_on``) for each ``context``.

    The backoff weight is the number of distinct following characters plus the counts of n-grams pruned as too rare.
    """
    grouped_by_context = counts_df.filter(F.col("gram") != START).groupBy(
        _ngram_context("gram").alias("context")
    )
    retained_counts = [F.sum(model).alias(f"{model}_kept") for model in MODELS]
    distinct_counts = [
        F.count_if(F.col(model) > 0).alias(f"{model}_kinds") for model in MODELS
    ]
    contexts_df = grouped_by_context.agg(*retained_counts, *distinct_counts).join(
        counts_df.withColumnRenamed("gram", "context"), "context", "left"
    )

    def build_weights(model: str) -> Column:
        backoff_weight = F.col(f"{model}_kinds") + F.zeroifnull(
            F.col(model) - F.col(f"{model}_kept")
        )
        return F.struct(
            F.col(f"{model}_kept").alias("kept"), backoff_weight.alias("passed_on")
        ).alias(f"{model}_weights")

    return contexts_df.select("context", *map(build_weights, MODELS))
